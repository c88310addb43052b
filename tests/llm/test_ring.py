from pyspark.sql import functions as F

from tardy.llm import ring
from tests.llm.corpora import documents


def test_shards_differ_by_one_and_slots_have_no_gaps(spark):
    rows = documents(spark, ["x"] * 500 + [(None, "y"), (None, None), (3, "x"), (3, "x")]).withColumn("slot", F.lit("old"))
    placed = ring.assign_shards(rows, 7)
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    slots = {}
    for r in placed.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(7)) and sum(map(len, slots.values())) == 504
    assert {len(s) for s in slots.values()} == {72}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert ring.assign_shards(rows.filter("doc_id < 0"), 7).count() == 0


def test_few_documents_move_when_a_shard_is_added(spark):
    rows = documents(spark, ["x"] * 3000).select("doc_id")
    before = {r["doc_id"]: r["shard"] for r in ring.assign_shards(rows, 10).collect()}
    after = {r["doc_id"]: r["shard"] for r in ring.assign_shards(rows, 11).collect()}
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 3000 * 0.35


def test_documents_of_a_full_shard_continue_clockwise():
    owners = ring.ring_points(2, 4)
    cell = owners.index(0)
    runs = ring.bounded_runs({cell: 5}, 2, 4)
    assert [(r["shard"], r["low"], r["high"], r["first_slot"]) for r in runs] == [(0, 0, 3, 0), (1, 3, 5, 0)]
