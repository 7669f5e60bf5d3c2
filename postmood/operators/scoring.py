"""Lexicon-and-rules sentiment scoring as DataFrame operations.

The model follows the published rule-based approach of Hutto and Gilbert
(ICWSM 2014): a lexicon of word valences and a few heuristics.

1. Tokenize on white space; strip outer ASCII punctuation unless two or
   fewer characters would remain.
2. A hit is a token whose lower-cased form is a lexicon token.
3. Capitals: if some but not all tokens are ALL-CAPS, an ALL-CAPS hit moves
   ``caps_boost`` away from zero.
4./5. For the tokens 1, 2 and 3 places earlier (nearest first, never
   wrapping): a booster or dampener adds ``sign(v) * weight * decay[d]``;
   a negator multiplies by its weight.
6. Hits before the first contrast word weigh 0.5, hits after it 1.5.
7. Sum the hit valences exactly (decimal arithmetic).
8. Emphasis: a non-zero sum moves away from zero for '!' and '?'.
9. Normalize ``s / sqrt(s^2 + alpha)``, round to four decimals, 32-bit float.

Plan shape: the documents are hash-partitioned by key once; tokens are
exploded, matched against the size-checked, broadcast word table, and only
hits and rule words survive; a window per document attaches the three
preceding rule words and the first contrast position; the per-document sum
and the join back to the documents then reuse that partitioning, so the
text is shuffled exactly once. Everything stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.columns import count_if, sentiment_label
from postmood.operators.sizing import broadcast_if_bounded

# Exact arithmetic type for valences: every rule constant has at most three
# decimals and at most ten decimals accumulate, so nothing is ever rounded.
VALENCE = "decimal(24,12)"

BOOSTER, DAMPENER, NEGATOR, CONTRAST = "booster", "dampener", "negator", "contrast"


@dataclass(frozen=True)
class ScorerRules:
    """Rule constants of the scorer, kept in one place."""

    caps_boost: str = "0.733"
    degree_decay: tuple[str, str, str] = ("1", "0.95", "0.9")
    contrast_before: str = "0.5"
    contrast_after: str = "1.5"
    exclaim_step: str = "0.292"
    exclaim_max: int = 4
    question_step: str = "0.18"
    question_many: str = "0.96"
    alpha: float = 15.0
    # Weights used when a rule word carries none.
    booster_weight: str = "0.293"
    dampener_weight: str = "-0.293"
    negator_weight: str = "-0.74"


DEFAULT_RULES = ScorerRules()


@dataclass(frozen=True)
class Reading:
    """How a text is cut into tokens, beyond white space: phrases that count
    as one token, and whether symbols stuck to a word stand apart."""

    phrases: tuple[str, ...] = ()
    symbols_apart: bool = False


PLAIN = Reading()


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def _sign(c: Column) -> Column:
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0))


def word_table(lexicon: DataFrame, rule_words: DataFrame,
               rules: ScorerRules = DEFAULT_RULES) -> DataFrame:
    """One row per known word: lexicon valence and/or rule kind and weight."""
    lex = lexicon.select(F.col("token"), F.col("valence").cast(VALENCE).alias("valence"))
    kind = F.lower(F.trim(F.col("kind")))
    default_weight = (F.when(kind == BOOSTER, _dec(rules.booster_weight))
                      .when(kind == DAMPENER, _dec(rules.dampener_weight))
                      .when(kind == NEGATOR, _dec(rules.negator_weight)))
    rw = rule_words.select(
        F.col("token"), kind.alias("kind"),
        F.coalesce(F.col("weight").cast(VALENCE), default_weight.cast(VALENCE)).alias("weight"))
    # Both inputs are keyed by token; one aggregation over their union
    # merges them (a single small shuffle instead of a sort-merge join).
    both = (lex.select("token", "valence", F.lit(None).cast("string").alias("kind"),
                       F.lit(None).cast(VALENCE).alias("weight"))
            .unionByName(rw.select("token", F.lit(None).cast(VALENCE).alias("valence"), "kind", "weight")))
    return both.where(F.col("token").isNotNull()).groupBy("token").agg(
        F.max("valence").alias("valence"), F.max("kind").alias("kind"), F.max("weight").alias("weight"))


def document_tokens(docs: DataFrame, key: str, text: str, carry: tuple[str, ...] = (), reading: Reading = PLAIN) -> DataFrame:
    """One row per token: key, 1-based position, raw token, stripped token,
    its lower-cased form, whether it is ALL-CAPS, and the document's
    capitals flag (some but not all tokens ALL-CAPS). A phrase of ``reading``
    is one token at its first word's position."""
    if reading.symbols_apart:
        docs = docs.withColumn(text, tx.symbols_apart(text))
    if reading.phrases:
        return _phrase_tokens(docs, key, text, carry, reading.phrases)
    # The whole-text tests run once per document, before the explode, so
    # exploded rows carry two booleans instead of the text. A text starting
    # with white space splits into a leading empty element, which shifts
    # the positions by one; empty elements are dropped.
    d = docs.select(F.col(key).alias("_key"), *carry, tx.has_caps_difference(F.col(text)).alias("caps_diff"),
                    tx.starts_with_ws(F.col(text)).alias("_lead"), tx.raw_tokens(F.col(text)).alias("_tokens"))
    # The outer explode infers no "non-empty array" filter, which would be
    # pushed below the document shuffle and make it differ from the join
    # side's; its NULL rows for empty texts are dropped right after.
    d = d.select("_key", *carry, "caps_diff", "_lead", F.posexplode_outer("_tokens").alias("_p", "raw"))
    d = d.where(F.col("raw") != F.lit("")).select(
        "_key", *carry, "caps_diff",
        (F.col("_p") + F.when(F.col("_lead"), 0).otherwise(1)).cast("int").alias("position"),
        "raw", tx.strip_punct("raw").alias("token"))
    return d.select(
        F.col("_key").alias(key), *carry,
        F.col("position"),
        F.col("raw"),
        F.col("token"),
        F.lower("token").alias("lower"),
        tx.is_caps("token").alias("is_caps"),
        F.col("caps_diff"),
    )


def _phrase_tokens(docs: DataFrame, key: str, text: str, carry: tuple[str, ...], phrases: tuple[str, ...]) -> DataFrame:
    """:func:`document_tokens` with phrases taken together."""
    d = docs.select(F.col(key).alias("_key"), *carry, tx.has_caps_difference(text).alias("caps_diff"),
                    F.filter(tx.raw_tokens(text), lambda t: t != "").alias("_raw"))
    d = d.withColumn("_token", F.transform("_raw", tx.strip_punct))
    d = d.select("_key", *carry, "caps_diff", F.posexplode_outer(F.arrays_zip("_raw", tx.phrase_units(F.col("_token"), phrases).alias("_unit"))).alias("_p", "_t"))
    unit = F.col("_t._unit")
    return d.where(unit.isNotNull()).select(
        F.col("_key").alias(key), *carry, (F.col("_p") + 1).cast("int").alias("position"), F.col("_t._raw").alias("raw"),
        unit.alias("token"), F.lower(unit).alias("lower"),
        F.when(F.contains(unit, F.lit(" ")), F.forall(F.split(unit, " "), tx.is_caps)).otherwise(tx.is_caps(unit)).alias("is_caps"), "caps_diff")


def hit_valences(docs: DataFrame, key: str, text: str, words: DataFrame,
                 rules: ScorerRules = DEFAULT_RULES, carry: tuple[str, ...] = (), reading: Reading = PLAIN) -> DataFrame:
    """One row per lexicon hit with its final valence and the rules it met.

    ``words`` is :func:`word_table` (already size-checked for broadcast).
    Columns: key, position, token (stripped), valence (exact decimal),
    caps_moved, degree_changed, negated, has_contrast.
    """
    toks = document_tokens(docs, key, text, carry, reading)
    known = toks.join(words, toks["lower"] == words["token"], "inner").select(
        toks[key], *[toks[c] for c in carry], toks["position"], toks["token"], toks["is_caps"], toks["caps_diff"],
        words["valence"], words["kind"], words["weight"])

    # Both windows share partitioning and ordering, so one sort serves both.
    ordered = Window.partitionBy(key, *carry).orderBy("position")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lagged = known.select(
        "*",
        F.min(F.when(F.col("kind") == CONTRAST, F.col("position"))).over(whole).alias("contrast_pos"),
        *[F.lag(F.struct("position", "kind", "weight"), n).over(ordered).alias(f"_prev{n}")
          for n in (1, 2, 3)],
    ).where(F.col("valence").isNotNull())

    # Rule steps are separate projections over named columns, so that no
    # step copies the expression tree of the previous one; independent
    # columns share a projection to keep the plan short.
    pos = F.col("position")
    prev = [F.col(f"_prev{n}") for n in (1, 2, 3)]
    at = {}
    for d in (1, 2, 3):
        kind_d = F.coalesce(*[F.when(p["position"] == pos - d, p["kind"]) for p in prev])
        weight_d = F.coalesce(*[F.when(p["position"] == pos - d, p["weight"]) for p in prev])
        at[d] = (kind_d, weight_d)
    flags = []
    for d in (1, 2, 3):
        kind_d, weight_d = at[d]
        flags.append(F.coalesce(kind_d.isin(BOOSTER, DAMPENER) & weight_d.isNotNull(), F.lit(False)).alias(f"_deg{d}"))
        flags.append(F.coalesce((kind_d == NEGATOR) & weight_d.isNotNull(), F.lit(False)).alias(f"_neg{d}"))
        flags.append(weight_d.alias(f"_w{d}"))
    valence = F.col("valence")
    caps_moved = F.col("caps_diff") & F.col("is_caps") & (valence != 0)
    step = lagged.select(
        key, *carry, "position", "token", "contrast_pos", *flags, caps_moved.alias("caps_moved"),
        F.when(caps_moved, valence + _sign(valence) * _dec(rules.caps_boost)).otherwise(valence)
        .cast(VALENCE).alias("v0"))
    degree_changed = F.lit(False)
    for d, decay in zip((1, 2, 3), rules.degree_decay):
        v = F.col(f"v{d - 1}")
        is_degree, is_negator, weight = F.col(f"_deg{d}"), F.col(f"_neg{d}"), F.col(f"_w{d}")
        degree_changed = degree_changed | (is_degree & (F.col(f"v{d - 1}") != 0))
        step = step.select(
            "*", F.when(is_degree, v + _sign(v) * weight * _dec(decay))
            .when(is_negator, v * weight).otherwise(v).cast(VALENCE).alias(f"v{d}"))

    cp = F.col("contrast_pos")
    factor = (F.when(cp.isNull(), _dec("1"))
              .when(pos < cp, _dec(rules.contrast_before))
              .when(pos == cp, _dec("1"))
              .otherwise(_dec(rules.contrast_after)))
    return step.select(
        F.col(key), *carry, pos.alias("position"), F.col("token"),
        (F.col("v3") * factor).cast(VALENCE).alias("valence"),
        F.col("caps_moved"), degree_changed.alias("degree_changed"),
        (F.col("_neg1") | F.col("_neg2") | F.col("_neg3")).alias("negated"),
        cp.isNotNull().alias("has_contrast"),
    )


def emphasized_sum(total: Column, text: Column, rules: ScorerRules = DEFAULT_RULES) -> Column:
    """Step 8: move a non-zero sum away from zero for '!' and '?'."""
    s = total
    e = F.least(tx.char_count(text, "!"), F.lit(rules.exclaim_max))
    q = tx.char_count(text, "?")
    bonus = (_dec(rules.exclaim_step) * e
             + F.when(q.isin(2, 3), _dec(rules.question_step) * q)
             .when(q > 3, _dec(rules.question_many))
             .otherwise(_dec("0")))
    return F.when(s != 0, s + _sign(s) * bonus).otherwise(s).cast("decimal(38,12)")


def normalize(s: Column, rules: ScorerRules = DEFAULT_RULES) -> Column:
    """Step 9: ``s / sqrt(s^2 + alpha)`` to four decimals as a 32-bit float."""
    x = s.cast("double")
    return F.round(x / F.sqrt(x * x + F.lit(rules.alpha)), 4).cast("float")


def punct_moved(total: Column, text: Column) -> Column:
    """Whether step 8 changed a non-zero sum."""
    return (total != 0) & ((tx.char_count(text, "!") > 0) | (tx.char_count(text, "?") >= 2))


class Scorer:
    """A sentiment scorer bound to a lexicon and rule words.

    ``lexicon``: (token, valence, ...); ``rule_words``: (token, kind, weight).
    The combined word table is broadcast after a row-count check of its inputs.
    ``phrases`` also finds lexicon entries of several words; ``symbols_apart``
    reads emoji and other symbols stuck to a word as tokens of their own.
    """

    def __init__(self, lexicon: DataFrame, rule_words: DataFrame,
                 rules: ScorerRules = DEFAULT_RULES, phrases: bool = False, symbols_apart: bool = False):
        self.rules = rules
        # Entries of several words are few; they become one pattern.
        several = lexicon.where(F.contains("token", F.lit(" "))).select("token").distinct().collect() if phrases else []
        self.reading = Reading(tuple(sorted(r["token"] for r in several)), symbols_apart)
        self.lexicon = lexicon
        self.rule_words = rule_words
        # The merged table has at most as many rows as its two inputs.
        self.words = broadcast_if_bounded(word_table(lexicon, rule_words, rules), [lexicon, rule_words])

    # ------------------------------------------------------------------
    def hits(self, docs: DataFrame, key: str, text: str, carry: tuple[str, ...] = ()) -> DataFrame:
        """Per-hit rows (see :func:`hit_valences`)."""
        return hit_valences(docs, key, text, self.words, self.rules, carry, self.reading)

    def sums(self, docs: DataFrame, key: str, text: str, carry: tuple[str, ...] = ()) -> DataFrame:
        """(key, carry..., raw_sum, n_hits, n_phrases) for documents with at least one hit."""
        return (self.hits(docs, key, text, carry).groupBy(key, *carry)
                .agg(F.sum("valence").alias("raw_sum"), F.count(F.lit(1)).alias("n_hits"),
                     count_if(F.contains("token", F.lit(" "))).alias("n_phrases")))

    def score_keyed(self, docs: DataFrame, key: str, text: str,
                    out: str = "sentiment_score", partitioned: bool = False, counts: tuple[str, ...] = ()) -> DataFrame:
        """Add column ``out``, and ``counts`` of :meth:`sums`, to ``docs``, whose
        ``key`` must be unique.

        NULL text scores NULL; text without hits scores 0.0. Unless
        ``partitioned`` says ``docs`` is already hash-partitioned by ``key``,
        it is repartitioned once so that every later step is narrow.
        """
        # Keys must be non-NULL. The documents are shuffled once: the token
        # branch and the join back both read the same exchange. A hash of
        # every column travels with the tokens and joins back beside the
        # key, so neither branch is pruned to fewer columns than the other
        # and the two exchanges stay identical (and are reused).
        d = docs.where(F.col(key).isNotNull())
        # Partitioning, windows, groups and the join all use the same keys.
        keys = [key] if partitioned else [key, "_row"]
        if not partitioned:
            row = F.xxhash64(*[F.col(c) for c in docs.columns])
            d = d.repartition(F.col(key), row).withColumn("_row", row)
        sums = self.sums(d, key, text, carry=tuple(keys[1:])).select(*keys, "raw_sum", *counts)
        joined = d.join(sums, keys, "left")
        total = F.coalesce(F.col("raw_sum"), _dec("0"))
        score = F.when(F.col(text).isNotNull(),
                       normalize(emphasized_sum(total, F.col(text), self.rules), self.rules))
        return joined.withColumn(out, score).select(*docs.columns, out, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])

    def score_column(self, df: DataFrame, text: str, out: str = "sentiment_score") -> DataFrame:
        """Add column ``out`` to any table, keyed or not, repeats kept.

        Each distinct text is scored once: the distinct texts are found with
        a map-side-combined aggregation (so a text repeated in a third of
        all rows costs one row per partition), scored in that partitioning
        under their SHA-256 digest, so that token rows don't carry the text,
        and joined back on the digest (adaptive execution splits a skewed
        join partition).
        """
        digest = F.sha2(F.col(text), 256)
        distinct = df.select(digest.alias("_k"), F.col(text).alias("_t")).where(F.col("_t").isNotNull()).dropDuplicates(["_k"])
        scored = self.score_keyed(distinct, "_k", "_t", out="_score", partitioned=True).select("_k", "_score")
        joined = df.join(scored, digest == scored["_k"], "left")
        return joined.select(*[df[c] for c in df.columns], F.col("_score").alias(out))

    def label(self, score_col: str = "sentiment_score") -> Column:
        return sentiment_label(score_col)
