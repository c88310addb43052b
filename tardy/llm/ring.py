"""Shard assignment on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring of cells. A document hashes to a cell and
belongs to the shard of the next point clockwise; where that shard is full, it
continues clockwise to the next point whose shard has room. The capacities add up
to the number of documents and differ by one at most, so the shards do too, while
all documents that meet no full shard stay where plain consistent hashing puts them.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring_points(shards: int, points: int) -> list[int]:
    """The owning shard of every cell: that of the next point clockwise."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            cell = int.from_bytes(hashlib.sha256(f"{shard}/{point}".encode()).digest()[:8], "big") % CELLS
            while cell in owner:
                cell = (cell + 1) % CELLS
            owner[cell] = shard
    owners, following = [0] * CELLS, owner[min(owner)]
    for cell in reversed(range(CELLS)):
        following = owner.get(cell, following)
        owners[cell] = following
    return owners


def bounded_runs(counts: dict[int, int], shards: int, points: int) -> list[dict]:
    """Runs of ranks within each cell that go to one shard, with their first slot there."""
    owners, total = ring_points(shards, points), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, runs = [0] * shards, []
    for cell in sorted(counts):
        rank, at = 0, cell
        while rank < counts[cell]:
            shard = owners[at]
            taken = min(room[shard] - used[shard], counts[cell] - rank)
            if taken:
                runs.append({"cell": cell, "low": rank, "high": rank + taken, "shard": shard, "first_slot": used[shard]})
                used[shard] += taken
                rank += taken
            at = (at + 1) % CELLS
    return runs


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", points: int = 128) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 within the shard).

    Columns of these names are replaced. NULL keys hash like a value of their own;
    rows with equal keys lie side by side on the ring, ordered by all their columns.
    The driver sees one count per ring cell, a fixed number for any input; the runs
    it returns number at most the cells plus the shards' changes, so they are broadcast.
    """
    spark, packed = rows.sparkSession, F.struct("*")
    place = F.xxhash64(F.lit("ring"), F.col(key))
    cell = F.pmod(place, F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    schema = "array<struct<cell int, low bigint, high bigint, shard int, first_slot bigint>>"
    runs = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(bounded_runs(counts, shards, points))), schema)))
    in_cell = Window.partitionBy("cell").orderBy("place", "tie")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    ranked = (rows.select(packed.alias("row"), cell.alias("cell"), place.alias("place"),
                          F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).alias("tie"))
              .withColumn("rank", F.row_number().over(in_cell) - 1))
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return (ranked.join(F.broadcast(runs).withColumnRenamed("cell", "of"), (F.col("cell") == F.col("of")) & inside)
            .select(*[F.col(f"row.`{c}`") for c in kept], "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot")))
