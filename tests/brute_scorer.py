"""A direct, row-at-a-time statement of the scoring rules, used only to test
the DataFrame scorer against it. Exact arithmetic with Decimal."""

import math
import string
import unicodedata
from decimal import Decimal

WHITE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
            + "".join(chr(c) for c in range(0x2000, 0x200B)))
# The same set as Python's own notion of white space.
assert WHITE == {chr(c) for c in range(0x110000) if chr(c).isspace()}


# Rule weights that apply when a rule word carries none.
DEFAULT_WEIGHTS = {"booster": 0.293, "dampener": -0.293, "negator": -0.74}


def tokens(text):
    out, cur = [], []
    for ch in text:
        if ch in WHITE:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def strip(tok):
    s = tok.strip(string.punctuation)
    return tok if len(s) <= 2 else s


def is_caps(tok):
    return tok.isupper()


def symbols_apart(text):
    """White space around each run of symbols that are not ASCII."""
    out, inside = [], False
    for ch in text:
        symbol = ord(ch) > 127 and unicodedata.category(ch)[0] == "S"
        joins = inside and ch in "\u200d\ufe0f"
        if (symbol or joins) != inside:
            out.append(" ")
        inside = symbol or joins
        out.append(ch)
    return "".join(out)


def with_phrases(toks, lexicon):
    """Tokens with each phrase in its first token's place and None behind it."""
    out, i = [], 0
    while i < len(toks):
        n = next((n for n in range(min(6, len(toks) - i), 1, -1) if " ".join(toks[i:i + n]).lower() in lexicon), 1)
        out += [" ".join(toks[i:i + n]), *[None] * (n - 1)]
        i += n
    return out


def hit_values(text, lexicon, rules, full=False):
    """[(position, token, valence, caps_moved, degree_changed, negated)];
    ``full`` also reads phrases and symbols stuck to words."""
    toks = [strip(t) for t in tokens(symbols_apart(text) if full else text)]
    n_caps = sum(1 for t in toks if is_caps(t))
    caps_diff = 0 < n_caps < len(toks)
    toks = with_phrases(toks, lexicon) if full else toks
    low = [t and t.lower() for t in toks]
    contrast = next((i for i, w in enumerate(low) if rules.get(w, (None,))[0] == "contrast"), None)
    out = []
    for i, w in enumerate(low):
        if w not in lexicon:
            continue
        v = Decimal(str(lexicon[w]))
        sign = lambda x: (x > 0) - (x < 0)
        caps = caps_diff and all(map(is_caps, toks[i].split(" "))) and v != 0
        if caps:
            v += sign(v) * Decimal("0.733")
        degree = neg = False
        for d, decay in ((1, "1"), (2, "0.95"), (3, "0.9")):
            j = i - d
            if j < 0:
                break
            kind, weight = rules.get(low[j], (None, None))
            if weight is None:
                weight = DEFAULT_WEIGHTS.get(kind)
            if kind in ("booster", "dampener"):
                degree = degree or v != 0
                v += sign(v) * Decimal(str(weight)) * Decimal(decay)
            elif kind == "negator":
                neg = True
                v *= Decimal(str(weight))
        if contrast is not None:
            v *= Decimal("0.5") if i < contrast else Decimal("1.5") if i > contrast else 1
        out.append((i + 1, toks[i], v, caps, degree, neg))
    return out


def score(text, lexicon, rules, full=False):
    if text is None:
        return None
    s = sum((h[2] for h in hit_values(text, lexicon, rules, full)), Decimal(0))
    if s != 0:
        sg = 1 if s > 0 else -1
        e = min(text.count("!"), 4)
        q = text.count("?")
        s += sg * Decimal("0.292") * e
        if q in (2, 3):
            s += sg * Decimal("0.18") * q
        elif q > 3:
            s += sg * Decimal("0.96")
    x = float(s)
    return round(x / math.sqrt(x * x + 15.0), 4)
