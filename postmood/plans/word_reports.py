"""Reports on words and sentences: what negative posts are about, which way
unknown words lean, how sentiment moves within a post, and which communities
use the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.functions import text as tx
from postmood.operators import ingest, loads
from postmood.operators.scoring import Scorer
from postmood.operators.sizing import broadcast_if_small
from postmood.plans.listings import flat_valid
from postmood.session import fresh_dir
from postmood.sources.tables import Tables

# A sentence ends behind a closing mark before white space, and at line breaks.
SENTENCE_BREAK = rf"(?<=[.!?]){tx.WS}|[\n\r]"

# A letter of any script, or anything outside ASCII, such as emoji.
WORD_OR_SYMBOL = r"\p{L}|[^\x00-\x7F]"


def distinct_words(text: str, pattern: str) -> Column:
    """The different lower-cased tokens of a text that match ``pattern``.

    They are found inside the row, so that a post counts once per word
    without a shuffle by post and word.
    """
    tokens = F.transform(tx.raw_tokens(text), lambda token: F.lower(tx.strip_punct(token)))
    return F.array_distinct(F.filter(tokens, lambda token: token.rlike(pattern)))


def known_words(lexicon: DataFrame, rule_words: DataFrame) -> DataFrame:
    words = lexicon.select(F.col("token").alias("word")).union(rule_words.select("token")).distinct()
    return broadcast_if_small(words)


def complaint_words(analytics: DataFrame, lexicon: DataFrame, rule_words: DataFrame, top: int = 10,
                    min_posts: int = 2) -> DataFrame:
    """Per community the ``top`` words that are unusually frequent in its
    negative posts, apart from sentiment words."""
    negative = F.col("sentiment_score_flag") == F.lit(fc.NEGATIVE)
    posts = analytics.select("community", F.coalesce(negative, F.lit(False)).alias("negative"), "text_content")
    counts = [fc.count_if(F.col("negative")).alias("n_negative"), fc.count_if(~F.col("negative")).alias("n_other")]
    totals = posts.groupBy("community").agg(*counts).select(
        F.col("community").alias("_community"), F.col("n_negative").alias("all_negative"), F.col("n_other").alias("all_other"))
    words = posts.select("community", "negative", F.explode(distinct_words("text_content", tx.HAS_LETTER)).alias("word"))
    found = (words.join(known_words(lexicon, rule_words), "word", "left_anti")
             .groupBy("community", "word").agg(*counts).where(F.col("n_negative") >= min_posts))
    odds = (2 * F.col("n_negative") + 1) / (2 * F.col("n_other") + 1)
    order = Window.partitionBy("community").orderBy(odds.desc(), F.col("n_negative").desc(), "word")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    lift = ((F.col("n_negative") / F.col("all_negative"))
            / F.nullif(F.col("n_other") / F.nullif("all_other", F.lit(0)), F.lit(0.0)))
    return (best.join(broadcast_if_small(totals), F.col("community").eqNullSafe(F.col("_community")))
            .select("community", "word", "rank", "n_negative", "n_other", lift.alias("lift")))


def unknown_word_polarity(raw: DataFrame, lexicon: DataFrame, rule_words: DataFrame, stage_path: str,
                          min_posts: int = 20) -> DataFrame:
    """Mean score of the posts around each word or emoji the lexicon lacks,
    and how far that is from the mean of all posts.

    Every post also counts under the NULL word, which gives the figures of
    all posts in the same pass. The counted words are written to ``stage_path``.
    """
    posts = raw.where(fc.body_passes("text_content")).select("id", "text_content")
    scored = Scorer(lexicon, rule_words).score_keyed(posts, "id", "text_content", out="score")
    words = F.concat(distinct_words("text_content", WORD_OR_SYMBOL), F.array(F.lit(None).cast("string")))
    score = F.col("score").cast("double")
    counted = (scored.select("score", F.explode(words).alias("word"))
               .join(known_words(lexicon, rule_words), "word", "left_anti")
               .groupBy("word").agg(F.count(F.lit(1)).alias("n_posts"), F.avg(score).alias("avg_score"),
                                    F.stddev_pop(score).alias("spread"))
               .where(F.col("word").isNull() | (F.col("n_posts") >= min_posts)))
    counted = loads.replace_stage(counted, stage_path)
    every = counted.where("word is null").first()
    mean, spread = (every["avg_score"], every["spread"]) if every else (None, None)
    shift = F.col("avg_score") - F.lit(mean).cast("double")
    return counted.where("word is not null").select(
        F.col("word").alias("token"), "n_posts", "avg_score", shift.alias("shift"),
        (shift * F.sqrt("n_posts") / F.lit(spread or None).cast("double")).alias("z"))


def sentence_sentiment(raw: DataFrame, scorer: Scorer) -> DataFrame:
    """Each post's sentences scored one by one: their number, mean, extremes,
    and how many are positive or negative. Posts without a sentence count 0."""
    sentences = F.filter(F.split("text_content", SENTENCE_BREAK), lambda s: s.rlike(tx.NOT_WS))
    posts = raw.where(fc.body_passes("text_content") & F.col("id").isNotNull())
    pieces = posts.select("id", F.posexplode_outer(sentences).alias("_n", "_sentence"))
    pieces = pieces.select(F.concat_ws("\t", "id", "_n").alias("_key"), "id", "_sentence")
    score = F.col("_score")
    return scorer.score_keyed(pieces, "_key", "_sentence", out="_score").groupBy("id").agg(
        F.count("_sentence").alias("n_sentences"), F.avg(score.cast("double")).alias("avg_score"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"),
        fc.count_if(score > fc.LABEL_THRESHOLD).alias("n_positive"),
        fc.count_if(score < -fc.LABEL_THRESHOLD).alias("n_negative"))


def suggest_communities(posts: DataFrame, communities: DataFrame, stage_path: str) -> DataFrame:
    """Untracked communities whose posts use the words of a tracked one.

    A word weighs the share of a community's posts that have it, times the
    logarithm of how few communities use it at all; ``similarity`` is the cosine
    of two communities' weights. Each untracked community gets the tracked one
    most similar to it, the first name of equals. ``posts`` holds each post
    once. The weights are written to ``stage_path``; from there on, work grows
    with the words and communities, not with the posts.
    """
    text = F.concat_ws("\n", "title", "text_content")
    words = distinct_words("text", tx.HAS_LETTER)
    # Every post also counts under the NULL word: the number of posts.
    counted = (posts.select("community", text.alias("text")).select("community", F.explode(F.concat(words, F.array(F.lit(None).cast("string")))).alias("word"))
               .groupBy("community", "word").agg(F.count(F.lit(1)).alias("n")))
    counted = loads.replace_stage(counted, stage_path)
    totals = counted.where("word is null").select("community", F.col("n").alias("n_posts"))
    users = counted.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("users"))
    n_communities = totals.count()
    tracked = communities.where("tracked").select("community", F.lit(True).alias("tracked"))
    about = totals.join(broadcast_if_small(tracked), "community", "left")
    rare = F.log(F.lit(n_communities) / F.col("users"))
    weights = (counted.join(users.where(F.col("users") < n_communities), "word").join(broadcast_if_small(about), "community")
               .select("community", "tracked", "word", (F.col("n") / F.col("n_posts") * rare).alias("weight")))
    norms = weights.groupBy("community").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    ours = weights.where("tracked").select("word", F.col("community").alias("nearest"), F.col("weight").alias("other"))
    common = (weights.where("tracked is null").join(ours, "word").groupBy("community", "nearest")
              .agg(F.sum(F.col("weight") * F.col("other")).alias("product")))
    norms = broadcast_if_small(norms)
    similar = (common.join(norms, "community").join(norms.select(F.col("community").alias("nearest"), F.col("norm").alias("other")), "nearest")
               .withColumn("similarity", F.col("product") / (F.col("norm") * F.col("other"))))
    # Sums differ in their last digits with the order of rows; these don't break ties.
    best = F.min(F.struct((-F.round("similarity", 12)).alias("order"), "nearest", "similarity")).alias("best")
    return similar.groupBy("community").agg(best).join(broadcast_if_small(totals), "community").select("community", "n_posts", "best.nearest", "best.similarity")


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def complaint_words_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return complaint_words(t.analytics_posts, t.lexicon, t.rule_words)


def unknown_word_polarity_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unknown_word_polarity(t.raw_posts, t.lexicon, t.rule_words, fresh_dir(spark, "word_scores"))


def sentence_sentiment_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentence_sentiment(t.raw_posts, Scorer(t.lexicon, t.rule_words))


def suggest_communities_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return suggest_communities(ingest.first_wins_dedup(flat_valid(t.listings)), t.communities, fresh_dir(spark, "community_words"))
