"""Human sentiment labels: cleanup, consensus, agreement, scorer evaluation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.functions.text import trimmed_ws
from postmood.operators import ingest
from postmood.operators.scoring import Scorer
from postmood.plans.listings import first_versions
from postmood.sources.tables import Tables

VALID_LABELS = ("positive", "neutral", "negative")

# Independent SQL (DuckDB) stating what cleanup and consensus return; tests compare.
_CLEAN_SQL = """
WITH v AS (SELECT post_id, annotator_id, annotated_at, lower(trim(label)) AS label FROM annotations
           WHERE lower(trim(label)) IN ('positive', 'neutral', 'negative')),
     m AS (SELECT post_id, annotator_id, MAX(annotated_at) AS t FROM v GROUP BY 1, 2),
     l AS (SELECT v.post_id, v.annotator_id, v.annotated_at, MIN(v.label) AS lo, MAX(v.label) AS hi
           FROM v JOIN m ON v.post_id = m.post_id AND v.annotator_id = m.annotator_id AND v.annotated_at = m.t
           GROUP BY 1, 2, 3),
     clean AS (SELECT post_id, annotator_id, lo AS label, annotated_at FROM l WHERE lo = hi)"""

ANNOTATION_CLEANUP_SQL = _CLEAN_SQL + """
SELECT post_id, annotator_id, label, annotated_at FROM clean"""

ANNOTATION_CONSENSUS_SQL = _CLEAN_SQL + """,
     g AS (SELECT post_id, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE label = 'positive') AS p,
                  COUNT(*) FILTER (WHERE label = 'neutral') AS u,
                  COUNT(*) FILTER (WHERE label = 'negative') AS q
           FROM clean GROUP BY post_id)
SELECT post_id, n AS n_annotators,
       CASE WHEN (p = greatest(p, u, q))::INT + (u = greatest(p, u, q))::INT + (q = greatest(p, u, q))::INT = 1
            THEN CASE WHEN p = greatest(p, u, q) THEN 'positive'
                      WHEN u = greatest(p, u, q) THEN 'neutral' ELSE 'negative' END END AS label,
       ROUND(greatest(p, u, q) / n, 4) AS agreement
FROM g"""


ANNOTATOR_AGREEMENT_SQL = _CLEAN_SQL + """,
     g AS (SELECT post_id, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE label = 'positive') AS p,
                  COUNT(*) FILTER (WHERE label = 'neutral') AS u,
                  COUNT(*) FILTER (WHERE label = 'negative') AS q
           FROM clean GROUP BY post_id),
     cons AS (SELECT post_id, CASE WHEN p > u AND p > q THEN 'positive' WHEN u > p AND u > q THEN 'neutral'
                                   WHEN q > p AND q > u THEN 'negative' END AS label
              FROM g WHERE n >= 2)
SELECT c.annotator_id, COUNT(*) AS n_labels, COUNT(*) FILTER (WHERE c.label = k.label) AS n_agree,
       ROUND(COUNT(*) FILTER (WHERE c.label = k.label) * 1.0 / COUNT(*), 4) AS rate
FROM clean c JOIN cons k ON k.post_id = c.post_id WHERE k.label IS NOT NULL GROUP BY c.annotator_id"""


def annotation_cleanup(annotations: DataFrame) -> DataFrame:
    """Each annotator's latest valid label per post.

    Labels are trimmed and lower-cased; NULL and unknown labels are dropped.
    One aggregation finds, per (post, annotator), the latest time and the
    largest and smallest label code at that time; a pair whose latest rows
    disagree is dropped. Exact repeats do not matter.
    """
    label = F.lower(trimmed_ws("label"))
    code = F.when(label == "positive", 1).when(label == "neutral", 2).when(label == "negative", 3)
    valid = annotations.select("post_id", "annotator_id", "annotated_at", code.alias("code")).where(
        F.col("code").isNotNull())
    g = valid.groupBy("post_id", "annotator_id").agg(
        F.max(F.struct("annotated_at", "code")).alias("hi"),
        F.max(F.struct(F.col("annotated_at"), (-F.col("code")).alias("neg"))).alias("lo"))
    name = F.when(F.col("hi.code") == 1, "positive").when(F.col("hi.code") == 2, "neutral").otherwise("negative")
    return g.where(F.col("hi.code") == -F.col("lo.neg")).select(
        "post_id", "annotator_id", name.alias("label"), F.col("hi.annotated_at").alias("annotated_at"))


def annotation_consensus(clean: DataFrame) -> DataFrame:
    """Majority label per post (NULL on a tie) and the share agreeing with it."""
    g = clean.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_annotators"),
        *[fc.count_if(F.col("label") == F.lit(lab)).alias(f"n_{lab}") for lab in VALID_LABELS])
    counts = [F.col(f"n_{lab}") for lab in VALID_LABELS]
    top = F.greatest(*counts)
    n_top = sum((c == top).cast("int") for c in counts)
    winner = F.coalesce(*[F.when(F.col(f"n_{lab}") == top, F.lit(lab)) for lab in VALID_LABELS])
    return g.select("post_id", "n_annotators", F.when(n_top == 1, winner).alias("label"),
                    F.round(top.cast("double") / F.col("n_annotators"), 4).alias("agreement"))


def annotator_agreement(clean: DataFrame, consensus: DataFrame) -> DataFrame:
    """Per annotator: labels on contested posts and how often they match consensus."""
    c = consensus.where((F.col("n_annotators") >= 2) & F.col("label").isNotNull()).select(
        "post_id", F.col("label").alias("consensus"))
    j = clean.join(c, "post_id")
    g = j.groupBy("annotator_id").agg(F.count(F.lit(1)).alias("n_labels"),
                                      fc.count_if(F.col("label") == F.col("consensus")).alias("n_agree"))
    return g.select("annotator_id", "n_labels", "n_agree",
                    F.round(F.col("n_agree").cast("double") / F.col("n_labels"), 4).alias("rate"))


def labelled_bodies(annotations: DataFrame, raw: DataFrame, listings: DataFrame) -> DataFrame:
    """(post_id, label, body) for posts with a consensus label and a scorable body.

    The body is the raw table's; posts missing there take the first fetched
    version from the listings.
    """
    consensus = annotation_consensus(annotation_cleanup(annotations)).where(F.col("label").isNotNull())
    raw_b = raw.select(F.col("id").alias("post_id"), F.col("text_content").alias("raw_body"),
                       F.lit(True).alias("in_raw"))
    # Only labelled posts missing from the raw table need a listing body:
    # their ids (found by a key-only anti-join) filter the listings before
    # the first-version aggregation, which then runs on those posts alone.
    need = ingest.missing_rows(consensus.select(F.col("post_id").alias("id")), raw, key="id")
    wanted = listings.join(need, "id", "left_semi")
    lst_b = first_versions(wanted, cols=("text_content",)).select(
        F.col("id").alias("post_id"), F.col("text_content").alias("listing_body"))
    j = consensus.select("post_id", "label").join(raw_b, "post_id", "left").join(lst_b, "post_id", "left")
    body = F.when(F.col("in_raw"), F.col("raw_body")).otherwise(F.col("listing_body"))
    return j.select("post_id", "label", body.alias("body")).where(fc.body_passes("body"))


def scored_labelled(annotations, raw, listings, scorer: Scorer) -> DataFrame:
    return scorer.score_keyed(labelled_bodies(annotations, raw, listings), "post_id", "body")


def _label_grid(spark) -> DataFrame:
    """The nine (label, predicted) pairs: a fixed 3 x 3 domain."""
    return spark.createDataFrame([(a, b) for a in VALID_LABELS for b in VALID_LABELS],
                                 "label string, predicted string")


def scorer_confusion_matrix(annotations, raw, listings, scorer: Scorer) -> DataFrame:
    """Consensus label against the scorer's label for every labelled body."""
    s = scored_labelled(annotations, raw, listings, scorer)
    counts = s.groupBy("label", F.lower(fc.sentiment_label("sentiment_score")).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    grid = F.broadcast(_label_grid(annotations.sparkSession))
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"))


THRESHOLDS = [Decimal(i) / 100 for i in range(5, 100, 5)]


def calibrate_label_thresholds(annotations, raw, listings, scorer: Scorer) -> DataFrame:
    """Accuracy against human labels for thresholds 0.05 .. 0.95; marks the best.

    Every post is expanded to one row per threshold (a generator, 19 rows
    per post), then counted per threshold.
    """
    s = scored_labelled(annotations, raw, listings, scorer)
    ts = F.array(*[F.lit(t).cast("decimal(3,2)") for t in THRESHOLDS])
    x = s.select("label", F.col("sentiment_score").cast("double").alias("score"), F.explode(ts).alias("threshold"))
    t = F.col("threshold").cast("double")
    predicted = (F.when(F.col("score") > t, "positive").when(F.col("score") < -t, "negative")
                 .otherwise("neutral"))
    g = x.groupBy("threshold").agg(F.count(F.lit(1)).alias("n_posts"),
                                   fc.count_if(predicted == F.col("label")).alias("n_correct"))
    best = Window.orderBy(F.col("n_correct").desc(), F.col("threshold").asc())
    return g.select("threshold", "n_posts", "n_correct",
                    F.round(F.col("n_correct").cast("double") / F.col("n_posts"), 4).alias("accuracy"),
                    (F.row_number().over(best) == 1).alias("best"))


def annotation_sample(analytics: DataFrame, annotations: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``k`` random unannotated posts per (community, label) stratum.

    The random order is a seeded hash of the post id, so the same seed
    gives the same sample; the per-stratum top-k is pushed below the shuffle.
    """
    done = annotations.select("post_id").distinct()
    cand = analytics.join(done, "post_id", "left_anti")
    ingest.raise_window_limit(analytics.sparkSession, k)
    w = Window.partitionBy("community", "sentiment_score_flag").orderBy(
        F.xxhash64(F.col("post_id"), F.lit(seed)), F.col("post_id"))
    ranked = cand.select("post_id", "community", "sentiment_score_flag", F.row_number().over(w).alias("_r"))
    return ranked.where(F.col("_r") <= k).drop("_r")


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def annotation_cleanup_at(spark, d):
    return annotation_cleanup(Tables(spark, d).annotations)


def annotation_consensus_at(spark, d):
    return annotation_consensus(annotation_cleanup(Tables(spark, d).annotations))


def annotator_agreement_at(spark, d):
    clean = annotation_cleanup(Tables(spark, d).annotations)
    return annotator_agreement(clean, annotation_consensus(clean))


def scorer_confusion_matrix_at(spark, d):
    t = Tables(spark, d)
    return scorer_confusion_matrix(t.annotations, t.raw_posts, t.listings, Scorer(t.lexicon, t.rule_words))


def calibrate_label_thresholds_at(spark, d):
    t = Tables(spark, d)
    return calibrate_label_thresholds(t.annotations, t.raw_posts, t.listings, Scorer(t.lexicon, t.rule_words))


def annotation_sample_at(spark, d):
    t = Tables(spark, d)
    return annotation_sample(t.analytics_posts, t.annotations)
