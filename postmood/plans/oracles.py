"""Independent SQL statements (DuckDB dialect) of what some queries return.

The statements live beside each query's code; this module only lists them
by query name. Each runs over the tables registered as views under their
names.
"""

from postmood.plans import annotations, archive, dashboard, listings, mood_changes, report_totals, tables_audit

ORACLES: dict[str, str] = {
    "sentiment_distribution": dashboard.SENTIMENT_DISTRIBUTION_SQL,
    "community_sentiment_distribution": dashboard.COMMUNITY_SENTIMENT_DISTRIBUTION_SQL,
    "sentiment_over_time": dashboard.SENTIMENT_OVER_TIME_SQL,
    "top_posts": dashboard.TOP_POSTS_SQL,
    "sentiment_histogram": dashboard.SENTIMENT_HISTOGRAM_SQL,
    "sentiment_by_hour_of_week": dashboard.SENTIMENT_BY_HOUR_OF_WEEK_SQL,
    "community_summary": dashboard.COMMUNITY_SUMMARY_SQL,
    "flag_consistency_check": dashboard.FLAG_CONSISTENCY_CHECK_SQL,
    "post_engagement_by_sentiment": dashboard.POST_ENGAGEMENT_BY_SENTIMENT_SQL,
    "author_sentiment_profile": dashboard.AUTHOR_SENTIMENT_PROFILE_SQL,
    "load_audit": tables_audit.LOAD_AUDIT_SQL,
    "primary_key_check": listings.PRIMARY_KEY_CHECK_SQL,
    "orphan_communities": listings.ORPHAN_COMMUNITIES_SQL,
    "listing_profile": listings.LISTING_PROFILE_SQL,
    "duplicate_listing_rows": listings.DUPLICATE_LISTING_ROWS_SQL,
    "daily_post_volume": listings.DAILY_POST_VOLUME_SQL,
    "top_authors_per_community": listings.TOP_AUTHORS_PER_COMMUNITY_SQL,
    "late_posts_report": listings.LATE_POSTS_REPORT_SQL,
    "annotation_cleanup": annotations.ANNOTATION_CLEANUP_SQL,
    "annotation_consensus": annotations.ANNOTATION_CONSENSUS_SQL,
    "annotator_agreement": annotations.ANNOTATOR_AGREEMENT_SQL,
    "flatten_posts": listings.FLATTEN_POSTS_SQL,
    "conform_raw_rows": listings.CONFORM_RAW_ROWS_SQL,
    "quarantine_bad_listings": listings.QUARANTINE_BAD_LISTINGS_SQL,
    "first_wins_dedup": listings.FIRST_WINS_DEDUP_SQL,
    "insert_if_absent": listings.INSERT_IF_ABSENT_SQL,
    "community_filter": listings.COMMUNITY_FILTER_SQL,
    "newest_per_community": listings.NEWEST_PER_COMMUNITY_SQL,
    "ingest_lag_stats": listings.INGEST_LAG_STATS_SQL,
    "score_growth": listings.SCORE_GROWTH_SQL,
    "edit_activity": listings.EDIT_ACTIVITY_SQL,
    "body_kind_summary": listings.BODY_KIND_SUMMARY_SQL,
    "weekly_sentiment_change": dashboard.WEEKLY_SENTIMENT_CHANGE_SQL,
    "community_sentiment_rank": dashboard.COMMUNITY_SENTIMENT_RANK_SQL,
    "rolling_sentiment_7d": dashboard.ROLLING_SENTIMENT_7D_SQL,
    "extreme_posts_daily": dashboard.EXTREME_POSTS_DAILY_SQL,
    "negative_spike_days": dashboard.NEGATIVE_SPIKE_DAYS_SQL,
    "engagement_correlation": dashboard.ENGAGEMENT_CORRELATION_SQL,
    "raw_analytics_reconciliation": tables_audit.RAW_ANALYTICS_RECONCILIATION_SQL,
    "load_run_summary": tables_audit.LOAD_RUN_SUMMARY_SQL,
    "author_community_overlap": tables_audit.AUTHOR_COMMUNITY_OVERLAP_SQL,
    "latest_post_snapshot": listings.LATEST_POST_SNAPSHOT_SQL,
    "sentiment_by_body_length": dashboard.SENTIMENT_BY_BODY_LENGTH_SQL,
    "rising_posts": listings.RISING_POSTS_SQL,
    "report_totals_upkeep": report_totals.REPORT_TOTALS_SQL,
    "sentiment_change_drivers": mood_changes.SENTIMENT_CHANGE_DRIVERS_SQL,
    "lasting_mood_change": mood_changes.LASTING_MOOD_CHANGE_SQL,
    "archive_raw_history": archive.ARCHIVE_RAW_HISTORY_SQL,
}
