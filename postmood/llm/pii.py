"""Personal data in texts, found and masked with built-in functions only.

Regular expressions propose spans; checksums (Luhn for cards, mod 97 for bank
accounts) and plain limits confirm them; words near a span raise its score.
Positions are code points, the end exclusive.

The patterns match what their plain forms match, but never backtrack over a
run of characters: a run can only start where the character before it is
outside the run, or where the last match ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.common import read_documents

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
SECRET = r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+"

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need more than their shape: score of the shape alone, then what
#: a right checksum and a telling word nearby add. A span counts from MIN_SCORE.
MIN_SCORE = 0.6
NEAR = 40  # characters before a span in which a telling word counts
IBAN_WORDS = r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"
SOCIAL_WORDS = r"(?i)\b(?:ssn|social security|tax id|taxpayer)\b"
SECRET_WORDS = r"(?i)\b(?:password|passwd|token|secret|api[_ -]?key|passwort|contraseña)\b[\x20\"'=:]*$"

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All matches with their positions: the gaps between matches come from
    ``split``, the matches from ``regexp_extract_all``. ``hint`` is a cheap
    pattern that every text with a match contains."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")),
                     lambda step: step["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.when(text.rlike(hint), F.aggregate(steps, start, add, lambda state: state["found"])).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_iban(value: Column) -> Column:
    """Country and check digits go to the end, letters count 10 to 35, and the
    number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step) == 1


def _told(text: Column, span: Column, words: str) -> Column:
    """Whether a telling word stands shortly before the span."""
    first = F.greatest(span["start"] - NEAR, F.lit(0))
    return F.substr(text, first + 1, span["start"] - first).rlike(words)


def pii_spans(text: Column) -> Column:
    """All spans of personal data as an array of (kind, start, end, value), by
    kind, then by position. NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    score = lambda alone, right, more: F.lit(alone) + F.when(right, more).otherwise(0.0)
    return F.when(text.rlike("[0-9@]"), F.concat(
        _matches(text, "email", EMAIL, "@"),
        F.filter(_matches(text, "ip", IP, r"[0-9]\.[0-9]"), lambda s: _is_ip(s["value"])),
        F.filter(_matches(text, "card", CARD, "[0-9][0-9 -]{14}"), lambda s: F.length(_digits(s["value"])).between(16, 19)
                 & F.call_function("luhn_check", _digits(s["value"]))),
        F.filter(_matches(text, "phone", PHONE, r"\+[0-9]"), lambda s: F.length(_digits(s["value"])).between(8, 15)),
        F.filter(_matches(text, "iban", IBAN, "[A-Z]{2}[0-9]{2}"), lambda s:
                 score(0.1, _is_iban(s["value"]), 0.5) + score(0.0, _told(text, s, IBAN_WORDS), 0.3) >= MIN_SCORE),
        F.filter(_matches(text, "social", SOCIAL, "[0-9]{3}-[0-9]{2}-"), lambda s: score(0.3, _told(text, s, SOCIAL_WORDS), 0.4) >= MIN_SCORE),
        F.filter(_matches(text, "secret", SECRET, "[0-9][A-Za-z_/+-]|[A-Za-z_/+-][0-9]"), lambda s: score(0.3, _told(text, s, SECRET_WORDS), 0.4) >= MIN_SCORE),
    )).otherwise(F.array().cast(_SPANS))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of spans that
    overlap, the first one names the whole stretch. NULL stays NULL."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.array(F.substr(text, state["at"] + 1, span["start"] - state["at"]), F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"]).alias("parts"))

    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, add, end))


def find_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows with an added (or replaced) column ``pii`` of spans."""
    return docs.withColumn("pii", pii_spans(F.col(text_col)))


def personal_data_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_pii(read_documents(spark, tables_dir)).select("doc_id", "pii")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))
