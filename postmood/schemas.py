"""Explicit schemas of every table the jobs read or write.

Nothing is inferred: listing files, CSV texts and targets are all read or
created with these types.
"""

from pyspark.sql import types as T

# A post record as landed from a community listing.
LISTING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("edited", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("community", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("listing_pos", T.IntegerType()),
])

LISTING_COLUMNS = [f.name for f in LISTING.fields]

# A listing file holds every column except the community, which is the
# name of the folder the file landed in.
LISTING_FILE = T.StructType([f for f in LISTING.fields if f.name != "community"]
                            + [T.StructField("community", T.StringType())])

# The raw table, key ``id``: the first stored version of every post.
RAW_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("post_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DecimalType(5, 2)),
    T.StructField("over_18", T.StringType()),
    T.StructField("edited", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("etl_insert_date", T.TimestampType()),
])

# Width limits of the raw table's bounded text columns, in code points.
RAW_KEY_MAX = 50
RAW_VALUE_MAX = {"community": 100, "author": 100, "post_type": 10}

# The scored stage, replaced each run.
SCORED_STAGE = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("score", T.LongType()),
    T.StructField("sentiment_score", T.FloatType()),
    T.StructField("sentiment_score_flag", T.StringType()),
])

SCORED_COLUMNS = [f.name for f in SCORED_STAGE.fields]

# The analytics table, key ``post_id``, read by the dashboard.
ANALYTICS_TABLE = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("score", T.LongType()),
    T.StructField("sentiment_score", T.DecimalType(5, 2)),
    T.StructField("sentiment_score_flag", T.StringType()),
    T.StructField("etl_insert_date", T.TimestampType()),
])

# A keyless table of free texts.
TEXTS = T.StructType([T.StructField("text", T.StringType())])
