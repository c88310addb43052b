import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tardy.llm import repeats
from tests.llm.corpora import documents, prose


def brute(texts, length):
    """Bytes of each text in strings of ``length`` bytes that start at two places."""
    places = defaultdict(list)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            places[data[at:at + length]].append((i, at))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i].update(range(at, at + length))
    return [bytes(b for at, b in enumerate((text or "").encode()) if at not in gone[i]) for i, text in enumerate(texts)]


def corpus(seed):
    rng = random.Random(seed)
    passage, long = prose(rng, 200), prose(rng, 1500)
    edited = long.split()
    for at in (100, 400, 420, 900):
        edited[at] = "ZZ"
    return [
        prose(rng, 300) + passage + prose(rng, 100), passage[:900] + prose(rng, 300), "é" + passage[20:] + "ü" * 3, long, " ".join(edited),
        long[3000:3399], long[3000:3400], long[3000:3401] + "!", "a" * 1500, "ab" * 500, prose(rng, 50) + "a" * 399, "", None, "short",
        prose(rng, 900), *[prose(rng, rng.randint(1, 40)) + passage[rng.randint(0, 300):] + prose(rng, rng.randint(1, 40)) for _ in range(12)],
    ]


@pytest.mark.parametrize("phrase_excerpts", [repeats.PHRASE_EXCERPTS, 3])
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, phrase_excerpts):
    monkeypatch.setattr(repeats, "PHRASE_EXCERPTS", phrase_excerpts)
    texts = corpus(5)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, kept in enumerate(brute(texts, 400)):
        assert bytes(rows[i]["kept"]) == kept, i
        assert rows[i]["n_bytes"] - rows[i]["n_removed"] == len(kept)


@pytest.mark.parametrize("length", [8, 9, 16, 31, 400])
def test_suffix_array_orders_strings_as_sorting_does(length):
    rng = random.Random(length)
    data = bytes(rng.choice(b"ab") for _ in range(700)) + b"\xff" * 450 + bytes(700) + prose(rng, 60).encode()
    places = np.array(sorted(rng.sample(range(len(data) - length + 1), 600)))
    ordered, same = repeats.suffix_array(data, places, length)
    strings = [data[at:at + length] for at in ordered]
    assert sorted(ordered) == list(places) and strings == sorted(strings)
    assert list(same) == [i > 0 and strings[i] == strings[i - 1] for i in range(len(strings))]
    assert [len(found) for found in repeats.suffix_array(data, places[:0], length)] == [0, 0]


def test_borders_are_ordered_by_their_triggers_alone(monkeypatch):
    texts = [text.encode() for text in corpus(7) if text and len(text.encode()) >= 400]
    docs, first, last, _, _ = repeats.phrases([(i, 0, text) for i, text in enumerate(texts)], 400, repeats.RollingHash(200_000))
    excerpts = [texts[doc][low:high + 400] for doc, low, high in zip(docs, first, last)]
    ordered, suffix_array = [], repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda data, places, length: ordered.append(len(places)) or suffix_array(data, places, length))
    found = [(docs[i], first[i] + at) for i, low, high in zip(*repeats.repeated_places(excerpts, 400)) for at in range(low, high + 1)]
    times = Counter(text[at:at + 400] for text in texts for at in range(len(text) - 399))
    assert sorted(found) == [(i, at) for i, text in enumerate(texts) for at in range(len(text) - 399) if times[text[at:at + 400]] > 1]
    assert ordered == [len(excerpts)] * 2


def test_long_texts_are_parsed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 3000)
    texts = corpus(6)
    pieces = [(i, start, text.encode()[start:start + 3399]) for i, text in enumerate(texts) if text
              for start in range(0, len(text.encode()) - 399, 3000)]
    rolling = repeats.RollingHash(200_000)
    docs, first, last, _, _ = repeats.phrases(pieces, 400, rolling)
    covered = sorted((d, x) for d, a, b in zip(docs.tolist(), first.tolist(), last.tolist()) for x in range(a, b + 1))
    assert covered == [(i, x) for i, text in enumerate(texts) for x in range(len((text or "").encode()) - 399)]


def test_equal_rows_repeat_each_other_and_empty_tables_work(spark):
    text = prose(random.Random(1), 100)
    rows = repeats.remove_repeats(documents(spark, [(7, text), (7, text), (None, text[:300]), (8, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["n_spans"]) for r in rows) == [
        (0, 0, 0), (7, len(text), 1), (7, len(text), 1), (8, 0, 0)]
    assert repeats.remove_repeats(documents(spark, ["x"]).filter("doc_id < 0")).count() == 0
