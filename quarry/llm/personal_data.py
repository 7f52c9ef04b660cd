"""Personal data: e-mail and IP addresses, card and phone numbers in text.

Fixed patterns find the plain forms. A semi-Markov conditional random field adds
others: it scores whole candidate spans by their shape, digit count, checksum and
neighbours, and dynamic programming over spans of bounded length picks boundaries
and kinds together. It learns from what the patterns find, and from the same
numbers written without their country code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]  # kind, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
# The longest candidate span, in runs of digits, runs of letters and single signs.
MAX_ATOMS = 14
# Digits in a number without letters, from the shortest IP address to the longest card number.
FEWEST, MOST = 4, 19
_SIGNS = frozenset(" .()+-")
_NINES = str.maketrans("012345678", "9" * 9)


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Around each @, so that long runs of letters elsewhere cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """The spans in plain form, by kind and start; those of different kinds may overlap."""
    if not _ANCHOR.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or an @; only there can a candidate span lie."""
    done, anchor = 0, _ANCHOR.search(text)
    while anchor:
        start, end = anchor.start(), anchor.end()
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and (not text[end].isspace() or text[end] == " " and _ANCHOR.search(text, end + 1, end + 6)):
            end += 1
        yield start, end
        done, anchor = end, _ANCHOR.search(text, end)


@lru_cache(maxsize=10_000)
def span_features(span: str, n_digits: int, before: str, after: str, checked: bool) -> tuple[str, ...]:
    """What the field sees of a candidate span: only properties of the span as a whole.

    `span` has 9 for every digit; `checked` tells that its digits pass the checksum of card numbers.
    """
    shape = re.sub(r"(\(?9\)?[ .()-]*)(?:9[ .()-]*)+", r"\1#", re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span)))
    edge = lambda c: "9" if c.isdigit() else "a" if c.isalpha() else "_" if c.isspace() or not c else c
    return (f"shape {shape[:24]}", f"digits {min(n_digits, 20)}", f"groups {len(re.findall('[0-9]+', span))}",
            f"ends {edge(span[0])}{edge(span[-1])}", f"beside {edge(before)}", f"beside {edge(after)}",
            f"card {checked}", f"signs {''.join(sorted(set(re.sub(r'[\w ]', '', span))))[:8]}")


class SpanField:
    """A semi-Markov conditional random field over the atoms of a region; atoms outside of spans score 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights if weights is not None else {}

    def candidates(self, region: str) -> tuple[list[int], Iterator[tuple[int, int, tuple[str, ...]]]]:
        """Atom boundaries, and the candidate spans as (first atom, end atom, features) by end.

        A candidate is either free of white space and holds an @, or it consists of `FEWEST` to `MOST`
        digits and signs used in numbers. That rules out nearly all of a long run of letters and digits.
        """
        atoms = _ATOM.findall(region)
        cuts = [0, *accumulate(map(len, atoms))]
        digits = [len(a) if "0" <= a[0] <= "9" else 0 for a in atoms]

        def spans() -> Iterator[tuple[int, int, tuple[str, ...]]]:
            word, at = 0, -1  # where the current word begins, and the last @
            for j, atom in enumerate(atoms, 1):
                word, at = j if atom.isspace() else word, j - 1 if atom == "@" else at
                least, n = max(0, j - MAX_ATOMS), 0
                starts = list(range(max(least, word), at + 1))
                for i in range(j - 1, least - 1 if digits[j - 1] else j - 1, -1):
                    n += digits[i]
                    if n > MOST or not digits[i] and atoms[i] not in _SIGNS:
                        break
                    if n >= FEWEST and atoms[i] != " ":
                        starts.append(i)
                for i in starts:
                    span = region[cuts[i]:cuts[j]]
                    found = _digits(span)
                    yield i, j, span_features(span.translate(_NINES), len(found), region[cuts[i] - 1:cuts[i]], region[cuts[j]:cuts[j] + 1],
                                              12 < len(found) < 20 and luhn(found))

        return cuts, spans()

    def score(self, kind: str, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features) - 4.0

    def best(self, region: str) -> list[tuple[str, int, int]]:
        """The best segmentation's spans (kind, start, end)."""
        cuts, spans = self.candidates(region)
        value, back, scores = [0.0] * len(cuts), [None] * len(cuts), {}
        done = 0
        for i, j, features in spans:
            if j > done:
                value[done + 1:j + 1] = [value[done]] * (j - done)
                done = j
            if features not in scores:
                scores[features] = [(kind, self.score(kind, features)) for kind in KINDS]
            for kind, score in scores[features]:
                if value[i] + score > value[j]:
                    value[j], back[j] = value[i] + score, (i, kind)
        found, j = [], len(cuts) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                found.append((kind, cuts[i], cuts[j]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, examples: list[tuple[str, list[Span]]], passes: int = 6, rate: float = 0.3) -> SpanField:
        """Raise the likelihood of the given segmentations by stochastic gradient steps."""
        for _ in range(passes):
            for region, labelled in examples:
                cuts, found = self.candidates(region)
                spans = [(i, j, kind, features) for i, j, features in found for kind in KINDS]
                gold = {(a, b, kind) for kind, a, b in labelled}
                n = len(cuts)
                scores = [self.score(kind, features) for _, _, kind, features in spans]
                ahead, behind = [0.0] * n, [0.0] * n
                into: list[list[int]] = [[] for _ in range(n)]
                out: list[list[int]] = [[] for _ in range(n)]
                for s, (i, j, *_rest) in enumerate(spans):
                    into[j].append(s)
                    out[i].append(s)
                for j in range(1, n):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[spans[s][0]] + scores[s] for s in into[j])])
                for i in range(n - 2, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *(behind[spans[s][1]] + scores[s] for s in out[i])])
                for s, (i, j, kind, features) in enumerate(spans):
                    expected = exp(min(0.0, ahead[i] + scores[s] + behind[j] - ahead[-1]))
                    error = ((cuts[i], cuts[j], kind) in gold) - expected
                    if abs(error) > 1e-3:
                        for f in features:
                            self.weights[kind, f] = self.weights.get((kind, f), 0.0) + rate * error
        return self


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


def _examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    spans = pattern_spans(text)
    for start, end in regions(text):
        gold, done = [], start
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= done and b <= end:
                gold.append((kind, a - start, b - start))
                done = b
        region = text[start:end]
        yield region, gold
        # The same phone number as written at home, without its country code.
        for kind, a, b in gold:
            home = re.sub(r"^\+[0-9]{1,3}[ -]", "", region[a:b])
            if kind == "phone" and len(home) < b - a:
                yield home, [(kind, 0, len(home))]


def fit_spans(docs: DataFrame, max_documents: int = 1_000) -> SpanField:
    """Learn spans from at most `max_documents` different texts with digits or an @, those of the smallest hashes.

    Null and empty texts teach nothing, and repeated ones count once; without any text the field adds no span.
    """
    texts = docs.select("text", F.xxhash64("text").alias("_hash")).filter(F.col("text").rlike("[0-9@]"))
    # Hashes alone are sorted first, so that no task receives more texts than the sample holds.
    last = texts.select("_hash").distinct().orderBy("_hash").limit(max_documents).agg(F.max("_hash")).first()[0]
    sample = texts.filter(F.col("_hash") <= F.lit(last)).dropDuplicates(["_hash"]).select("text").toLocalIterator()
    return SpanField().learn(sorted({(region, tuple(gold)) for r in sample for region, gold in _examples(r["text"])}))


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans: these and those of the field that overlap none of them."""
    base = pattern_spans(text)
    added = []
    for start, end in regions(text):
        taken = [(a, b) for _, a, b in base if a < end and b > start]
        for kind, a, b in field.best(text[start:end]):
            if all(b + start <= x or a + start >= y for x, y in taken):
                added.append((kind, a + start, b + start))
    order = lambda s: (KINDS.index(s[0]), s[1])
    return sorted(base, key=order), sorted(base + added, key=order)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Each row of `docs` (with text) as struct `row`, with `base` (pattern spans), `spans` (all) and `redacted`.

    Spans are (kind, start, end) in code points, end exclusive, by kind and start. A null or empty
    text has none, and a null text stays null; rows that repeat get equal results.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            plain = texts.to_pylist()
            found = [find_spans(t or "", field) for t in plain]
            rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans[i]] for spans in found] for i in (0, 1)]
            return [*(pa.array(r, kind) for r in rows),
                    pa.array([t if t is None else redacted(t, spans) for t, (_, spans) in zip(plain, found)], pa.string())]
        return compute

    return map_texts(docs, f"base {SPANS}, spans {SPANS}, redacted string", make)


def spans_text(spans: str) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, field: SpanField) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind in brackets, and `n_chars`, if there, corrected."""
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return personal_data(docs, field).select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
