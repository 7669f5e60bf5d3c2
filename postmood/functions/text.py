"""Tokenizer expressions for the sentiment scorer, as Java regular expressions.

A token is a maximal run of non-white-space characters. White space is the
set Python's ``str.split()`` splits on: Unicode White_Space plus the four
information separators U+001C..U+001F. The no-break space counts; the
zero-width space (U+200B) does not.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postmood.functions.columns import col_

# White space characters, written out so that every engine agrees.
WS_CHARS = r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WS = f"[{WS_CHARS}]"
NOT_WS = f"[^{WS_CHARS}]"

# ASCII punctuation, the characters stripped from token ends.
PUNCT_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Cased-letter classes: a token is ALL-CAPS when it has an upper-case letter
# and no lower-case or title-case letter (Python's ``str.isupper``).
_LOWER = r"\p{IsLowercase}\p{IsTitlecase}"
_UPPER = r"\p{IsUppercase}"
CAPS_TOKEN = f"^(?=[^{_LOWER}]*+$)[^{_UPPER}]*+{_UPPER}"

# Whole-text tests: some token is ALL-CAPS; some token is not. Possessive
# repeats (*+) never step back, so the time follows the length of the text.
_START = f"(?<!{NOT_WS})"
_END = f"(?!{NOT_WS})"
HAS_CAPS_TOKEN = f"{_START}(?=[^{WS_CHARS}{_LOWER}]*+{_END})[^{WS_CHARS}{_UPPER}]*+{_UPPER}"
HAS_PLAIN_TOKEN = f"{_START}(?:[^{WS_CHARS}{_LOWER}]*+[{_LOWER}]|[^{WS_CHARS}{_UPPER}]++{_END})"

# A run of symbols outside ASCII, such as emoji with their joiners.
SYMBOL_RUN = r"[\p{S}&&[^\x00-\x7F]][[\p{S}&&[^\x00-\x7F]]\u200D\uFE0F]*+"

# Letters of any script, for "word-like" token filters.
HAS_LETTER = r"\p{L}"


def trimmed_ws(text: str | Column) -> Column:
    return F.regexp_replace(col_(text), f"^{WS}+|(?<!{WS}){WS}+$", "")


def raw_tokens(text: str | Column) -> Column:
    """Split on runs of white space. Only the first element (text starting
    with white space) and the last (text ending with it) can be empty."""
    return F.split(col_(text), f"{WS}+")


def starts_with_ws(text: str | Column) -> Column:
    return F.coalesce(col_(text).rlike(f"^{WS}"), F.lit(False))


def strip_punct(token: str | Column) -> Column:
    """Strip outer ASCII punctuation unless two or fewer characters remain."""
    tok = col_(token)
    stripped = F.btrim(tok, F.lit(PUNCT_CHARS))
    return F.when(F.length(stripped) <= F.lit(2), tok).otherwise(stripped)


def is_caps(token: str | Column) -> Column:
    return col_(token).rlike(CAPS_TOKEN)


def symbols_apart(text: str | Column) -> Column:
    """The text with white space around every run of symbols, so that
    'great😀' becomes two tokens."""
    return F.regexp_replace(col_(text), SYMBOL_RUN, " $0 ")


# Around a phrase that was found, and in place of its other tokens.
_OPEN, _CLOSE = "\x01", "\x02"


def phrase_units(tokens: Column, phrases: Sequence[str]) -> Column:
    """For every stripped token the phrase that starts there, NULL for the
    phrase's other tokens, and the token itself outside of phrases.

    The text is read once from its start; the longest phrase wins, whatever
    its case, and reading goes on behind it.
    """
    literal = "|".join(re.sub(r"([^\w\s])", r"\\\1", p) for p in sorted(phrases, key=len, reverse=True))
    text = F.array_join(F.transform(tokens, lambda t: F.translate(t, _OPEN + _CLOSE, "\x03\x03")), " ")
    found = F.regexp_replace(text, f"(?iu)(?<![^ ])(?:{literal})(?![^ ])", f"{_OPEN}$0{_CLOSE}")
    units = F.regexp_extract_all(found, F.lit(f"{_OPEN}[^{_CLOSE}]*{_CLOSE}|[^ ]+"), F.lit(0))
    others = lambda unit: F.array_repeat(F.lit(None).cast("string"), F.size(F.split(unit, " ")) - 1)
    return F.flatten(F.transform(units, lambda unit: F.concat(F.array(F.translate(unit, _OPEN + _CLOSE, "")), others(unit))))


def has_caps_difference(text: str | Column) -> Column:
    """Some but not all tokens of the text are ALL-CAPS."""
    t = col_(text)
    return F.coalesce(t.rlike(HAS_CAPS_TOKEN) & t.rlike(HAS_PLAIN_TOKEN), F.lit(False))


def char_count(text: str | Column, ch: str) -> Column:
    """Occurrences of one character in the text."""
    t = col_(text)
    return F.length(t) - F.length(F.translate(t, ch, ""))
