"""Packing: every token lies in exactly one piece, and the cuts are the cheapest."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tardy.llm import packing

from .corpora import documents, prose

# Made up for the test: very long runs, a marker written out in the text, NULL and empty texts.
ODD = [None, "", " ", "a" * 50_000, "\n" * 30_000, " " * 400_000 + "x", "it ends.<|endoftext|> It goes on", "žluťoučký kůň 馬 🐎\x00"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_join_to_the_documents(spark, tokenizer):
    rng = random.Random(4)
    texts = ODD + [". ".join(prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    pieces = packing.pack_documents(documents(spark, texts), 256).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        mine = sorted(by_document[i], key=lambda p: p.start)
        ids = [int(x) for p in mine for x in np.frombuffer(p.ids, "<u4")]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in mine] == list(np.cumsum([0] + [len(p.ids) // 4 for p in mine[:-1]]))
        assert {p.doc_tokens for p in mine} == {len(ids)}
    padded = total = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        lengths = [len(p.ids) // 4 for p in parts]
        assert [p.offset for p in parts] == list(np.cumsum([0] + lengths[:-1])) and sum(lengths) <= 256
        total += sum(lengths)
        padded += 0 if sum(lengths).bit_count() == 1 else 256 - sum(lengths)
    assert padded < total / 50


def all_costs(places, penalties, length):
    """The least cost of every way to cut, tried one by one."""
    best = {0: 0}
    for j, penalty in zip(places[1:], penalties[1:]):
        best[j] = min(best[i] + (0 if (j - i).bit_count() == 1 else length - (j - i)) + penalty
                      for i in places if i < j and j - i <= length)
    return best[places[-1]]


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_the_cheapest(seed):
    rng = random.Random(seed)
    length = rng.choice([1, 5, 16, 30])
    ends = np.cumsum([rng.randint(1, 50) for _ in range(12)])
    sentences = np.array(sorted(rng.sample(range(1, int(ends[-1])), int(ends[-1]) // 9)), int)
    places, penalties = packing.cut_penalties(ends, sentences, length)
    cuts = packing.choose_cuts(places, penalties, length)
    price = dict(zip(places, penalties))
    steps = np.diff(cuts).tolist()
    assert max(steps) <= length and cuts[-1] == ends[-1]
    spent = sum((0 if s.bit_count() == 1 else length - s) + price[c] for s, c in zip(steps, cuts[1:]))
    assert spent == all_costs(places, penalties, length)


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
