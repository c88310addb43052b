import random

from tardy.llm import mixing
from tests.llm.corpora import documents, prose


def level_targets(sizes, weights):
    """Targets by repeated resharing of what exceeds three times a source."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(3 * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [3 * s if i in full else rest * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > 3 * sizes[i] + 1e-9}
        if not over:
            return targets
        full |= over


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 300)), "en", source, 0) for i, source in
            enumerate(["a"] * 200 + ["b"] * 10 + ["é"] * 90 + ["c"] * 2 + [None] * 40)]
    rows += [(900, None, "en", "a", 0), (901, " ", "en", "b", 0), (902, "x y", "en", "b", 0), (902, "x y", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = mixing.taken_words(*mixing.mix_sources(docs, [1.0, 2.0, 3.0])).collect()
    assert len(found) == len(rows)
    by_source = {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        entry = by_source.setdefault((r["source_size"], r["target"]), [0, 0])
        entry[0] += r["taken"]
        entry[1] += r["size"]
    sizes = [sum(len((t or "").split()) for _, t, _, s, _ in rows if s == source) for source in ["a", "b", "c", "é", None]]
    want = level_targets(sizes, [1, 2, 3, 1, 2])
    assert sorted(by_source) == sorted((s, by_source and next(t for z, t in by_source if z == s)) for s in sizes)
    for size, target in zip(sizes, want):
        (given, (taken, held)), = [(k, v) for k, v in by_source.items() if k[0] == size]
        assert abs(given[1] - target) < 1e-6 * max(1, target) and held == size
        assert abs(taken - target) <= 0.5


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    sizes = {"large": (40_000, 60_000), "small": (1, 500), "some": (3, 700), "tiny": (1, 1)}
    sized = spark.createDataFrame([(i, source, size, i, i) for source, (rows, size) in sizes.items() for i in range(rows)],
                                  "doc_id bigint, source string, size bigint, text_hash bigint, place bigint")
    sources = sized.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size")
    targets = mixing.source_targets(sources, [1.0]).checkpoint()
    assert targets.agg({"block_words": "max"}).first()[0] == mixing.BLOCK_WORDS
    laid = mixing.lay_out(sized.filter("source != 'large'"))
    schedule = mixing.mix_schedule(laid, targets)
    taken = {r["source"]: r["taken"] for r in schedule.groupBy("source").agg({"words": "sum"}).toDF("source", "taken").collect()}
    assert taken == {"small": 1500, "some": 6300, "tiny": 3}
    # Every tenth of the mix holds a tenth of the source.
    tenths = schedule.filter("source = 'some'").selectExpr("floor(position * 10) as tenth", "words").groupBy("tenth").sum("words").collect()
    assert len(tenths) == 10 and all(abs(words - 630) <= 64 for _, words in tenths)


def test_documents_are_repeated_or_left_out_whole(spark):
    rng = random.Random(3)
    docs = documents(spark, [prose(rng, 40) for _ in range(300)] + [None, ""])
    mixed = mixing.mixed_documents(docs, [1.0, 5.0, 1.0])
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(sum(counts.values()) - 300) < 15 and counts["s1"] > 3 * counts["s0"]
    assert mixed.exceptAll(mixing.mixed_documents(docs, [1.0, 5.0, 1.0])).count() == 0
    assert mixing.mixed_documents(docs.filter("doc_id < 0"), [1.0]).count() == 0


def test_a_source_is_numbered_in_many_parts(spark):
    rows = spark.range(1000).selectExpr("'s' as source", "id as place", "id % 5 as size")
    placed = mixing.running_start(rows, "source", (rows.place / 100).cast("int"), ["place"], "size", "start").orderBy("place").collect()
    at = 0
    for r in placed:
        assert r["start"] == at
        at += r["size"]


def test_every_stretch_of_the_mix_holds_the_shares(spark):
    sized = spark.createDataFrame([(i, source, 50, i, i * 7919 % 997) for source, rows in (("a", 600), ("b", 300), (None, 100)) for i in range(rows)],
                                  "doc_id bigint, source string, size bigint, text_hash bigint, place bigint")
    targets = mixing.source_targets(sized.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size"), [1.0, 2.0, 1.0]).checkpoint()
    wanted = {r["source"]: r["target"] for r in targets.collect()}
    schedule = mixing.mix_schedule(mixing.lay_out(sized), targets)
    found = schedule.selectExpr("source", "floor(position * 20) as part", "words").groupBy("source", "part").sum("words").collect()
    assert len(found) == 60 and all(abs(words - wanted[source] / 20) < 0.15 * wanted[source] / 20 + 64 for source, _, words in found)


def test_mixed_documents_come_in_the_order_of_the_mix(spark):
    rng = random.Random(8)
    docs = documents(spark, [prose(rng, 40) for _ in range(300)])
    order = [r["source"] for r in mixing.mixed_documents(docs, [1.0, 2.0, 3.0]).collect()]
    shares = [[order[at:at + 60].count(source) for source in ("s0", "s1", "s2")] for at in range(0, 240, 60)]
    assert all(abs(n - want) <= 9 for part in shares for n, want in zip(part, (10, 20, 30)))
