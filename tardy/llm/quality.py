"""A quality classifier that learns from heuristics instead of labels.

Overlapping heuristic labellers vote good, bad or abstain on every document.
Expectation-maximisation estimates how accurate each labeller is from the votes of all
documents alone, which gives every vote pattern the probability that its document is
good. A linear scorer over hashed word shapes is trained on these probabilities and
scores every document, also those on which the labellers abstain.

NULL and wordless texts have probability and score 0. Repeated rows are scored alike.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.texts import scan_texts

FEATURES = 1 << 14
#: Every letter as a or A, every digit as 0; characters beyond ASCII count as small letters.
SHAPE = bytes(0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b
              for b in range(256))
GOOD, BAD, NONE = "+", "-", "0"


def _flaw(share: float, bad_from: float) -> str:
    """A labeller that knows one flaw: it says nothing about documents without it."""
    return BAD if share >= bad_from else NONE


def votes(text: bytes) -> str:
    """One sign per labeller: + good, - bad, 0 no opinion."""
    words = text.split()
    if not words:
        return NONE * 8
    shape, n = text.translate(SHAPE), len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lower, upper = shape.count(b"a"), shape.count(b"A")
    letters = max(1, lower + upper)
    sentences, different = text.count(b".") + text.count(b"?"), len(set(words)) / n
    return "".join((
        _flaw((len(text) - len(text.translate(None, b"#*$%&|<>"))) / n, 0.15),            # stray symbols
        _flaw(upper / letters, 0.4),                                                      # shouting
        _flaw(text.count(b"!") / n, 0.15),                                                # exclamation marks
        _flaw(1 - len(set(lines)) / len(lines), 0.3),                                     # repeated lines
        _flaw(1 - different, 0.75 if n < 2000 else 0.9),                                  # repeated words
        GOOD if 0.02 <= sentences / n <= 0.5 else NONE,                                   # words in sentences
        GOOD if different >= 0.4 else NONE,                                               # a varied vocabulary
        GOOD if letters >= 0.9 * sum(map(len, words)) else NONE,                          # words of letters
    ))


def fit_labellers(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability of a good document for every vote pattern.

    Each labeller says each of +, -, 0 with its own probability for good and for bad
    documents; these and the share of good documents are estimated in turn with the
    probabilities of the patterns. The first guess is a vote in which one bad word
    weighs as much as good ones of half the labellers.
    """
    names, weight = list(patterns), np.array(list(patterns.values()), float)
    said = np.array([[[c == s for s in (GOOD, BAD, NONE)] for c in name] for name in names], float)
    lead = said[:, :, 0].sum(axis=1) - said.shape[1] / 2 * said[:, :, 1].sum(axis=1)
    good = 1 / (1 + np.exp(-lead))
    for _ in range(rounds):
        logs = []
        for part in (good, 1 - good):
            counts = np.einsum("p,plv->lv", part * weight, said) + 1
            share = (part @ weight + 1) / (weight.sum() + 2)
            logs.append(np.log(share) + np.einsum("plv,lv->p", said, np.log(counts / counts.sum(axis=1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(names, good.tolist()))


def word_shapes(text: bytes, buckets: dict[bytes, int]) -> tuple[list[int], list[float]]:
    """Hashed features of a text: the share of words with each shape (first and last three signs)."""
    words = text.translate(SHAPE).split()
    shares: dict[int, float] = {}
    for shape, count in Counter([w[:1] + w[-3:] for w in words]).items():
        if shape not in buckets:
            buckets[shape] = int.from_bytes(hashlib.blake2b(shape, digest_size=8).digest(), "big") % FEATURES
        at = buckets[shape]
        shares[at] = shares.get(at, 0.0) + count / len(words)
    return list(shares), list(shares.values())


def fit_scorer(rows: list[tuple[list[int], list[float], float]], rounds: int = 400, rate: float = 4.0) -> np.ndarray:
    """Weights (the last one is the constant) of a logistic model for probabilities, by gradient steps with momentum."""
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    at = np.array([i for r in rows for i in r[0]], np.int64)
    value = np.array([v for r in rows for v in r[1]])
    goal = np.array([r[2] for r in rows])
    weights, speed = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for _ in range(rounds if rows else 0):
        miss = goal - 1 / (1 + np.exp(-np.bincount(owner, weights[at] * value, len(rows)) - weights[-1]))
        speed = 0.9 * speed + np.append(np.bincount(at, miss[owner] * value, FEATURES), miss.sum()) / len(rows)
        weights += rate * speed
    return weights


def _votes_only() -> Callable[[bytes], tuple]:
    return lambda text: (votes(text),)


def _with_shapes() -> Callable[[bytes], tuple]:
    buckets: dict[bytes, int] = {}

    def scan(text: bytes) -> tuple:
        at, shares = word_shapes(text, buckets)
        return votes(text), at, [int(s * 1e9) for s in shares]
    return scan


def score_quality(documents: DataFrame, sample: int = 20_000, keep_from: float = 0.5) -> DataFrame:
    """``doc_id, votes, probability`` (labellers), ``score`` (scorer) and ``kept``, for every row.

    The votes of all documents are counted; at most 3^8 patterns reach the driver. The
    scorer is fitted on about ``sample`` documents, those with the smallest hashes of id and
    text. Repeated rows count once there, so copies and shared ids neither crowd the sample nor empty it.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text")
    patterns = scan_texts(texts.select("text"), _votes_only, "votes string").groupBy("votes").count().collect()
    counts = {r["votes"]: r["count"] for r in patterns}
    good = fit_labellers(counts) if counts else {}
    hashed = F.xxhash64(F.lit("quality"), "doc_id", "text")
    different = texts.agg(F.approx_count_distinct(hashed)).first()[0]
    place = F.pmod(hashed, F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = scan_texts(texts.filter(place < sample / max(1, different)).distinct(), _with_shapes,
                        "votes string, shapes array<bigint>, shares array<bigint>").collect()
    chosen.sort(key=lambda r: (str(r["doc_id"]), r["votes"], r["shapes"], r["shares"]))
    weights = fit_scorer([(r["shapes"], [s / 1e9 for s in r["shares"]], good[r["votes"]]) for r in chosen])
    shared = context.broadcast((good, weights))

    def scorer() -> Callable[[bytes], tuple]:
        buckets: dict[bytes, int] = {}
        good, weights = shared.value

        def scan(text: bytes) -> tuple:
            said = votes(text)
            at, shares = word_shapes(text, buckets)
            if not at:
                return said, 0.0, 0.0
            return said, good[said], float(1 / (1 + np.exp(-weights[at] @ np.array(shares) - weights[-1])))
        return scan

    return scan_texts(texts, scorer, "votes string, probability double, score double").withColumn("kept", F.col("score") >= keep_from)
