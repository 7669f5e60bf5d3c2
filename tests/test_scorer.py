"""The DataFrame scorer against hand-computed cases and a direct Python
statement of the same rules over every real text."""

import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.operators.scoring import Scorer

# Hand-computed cases: (text, expected score). Lexicon good = 2, bad = -2;
# booster "very", dampener "slightly", negator "not", contrast "but".
CASES = [
    ("the table", 0.0), ("it is good", 0.4588), ("it is (good).", 0.4588), ("it is GOOD", 0.5766),
    ("IT IS GOOD", 0.4588), ("it is very good", 0.5095), ("it is very bad", -0.5095),
    ("it is slightly good", 0.4033), ("it is not good", -0.357), ("it is not very good", -0.4013),
    ("good it is not", 0.4588), ("good but bad", -0.4588), ("it is good!!!!!", 0.6331),
    ("is it bad??", -0.5204), ("good bad!", 0.0), ("", 0.0), ("   ", 0.0), (None, None),
    ("good it is", 0.4588), ("very\u200bgood", 0.0), ("bad?!?!?", -0.6278),
]


@pytest.fixture(scope="module")
def toy_scorer(spark):
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    rules = spark.createDataFrame(
        [("very", "booster", 0.293), ("slightly", "dampener", -0.293), ("not", "negator", -0.74),
         ("but", "contrast", None)], "token string, kind string, weight double")
    return Scorer(lex, rules)


def test_capitals_tests_equal_their_definition(spark):
    tokens = ["A", "a", "AB", "Ab", "aB", "1", "A1", "1a", "ǅ", "Éa", "É", "漢", "A漢", "!", "A!", "ß"]
    texts = [" ".join(p) for n in (1, 2) for p in product(tokens, repeat=n)] + ["", " ", " A\u00a0b ", "a\nB"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tx.has_caps_difference("text"), tx.is_caps("text")).collect()
    for text, differs, caps in rows:
        assert differs == (len({t.isupper() for t in text.split()}) == 2), text
        if text in tokens:
            assert caps == text.isupper(), text


def _brute_tables(t):
    lexicon = {r["token"]: r["valence"] for r in t.lexicon.collect()}
    rules = {r["token"]: (r["kind"], r["weight"]) for r in t.rule_words.collect()}
    return lexicon, rules
