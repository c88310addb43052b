"""Repair of conversations whose turns are missing, repeated, blank, cut short or mislabelled.

A sound conversation is empty, or alternates between user and assistant turns, beginning with
a user turn (a system turn may come before) and ending with an assistant turn. The
repair is the cheapest sequence of edits that gets there: keep a turn (K, free), give it
the role user or assistant (R, 1), delete it (D, 2), or insert an empty turn (I, 5). Blank
turns and turns that repeat an earlier one must be deleted; keeping one that ends
without a full stop, exclamation or question mark costs 5 more. Among equally cheap repairs
the one whose edits come first in the alphabet is taken.

Turns are sorted by conversation and turn over the whole table, so a very long conversation
lies in several parts. Each part is summed up as the costs of crossing it between four
states; these few numbers are chained per conversation, and then every part is repaired by
itself. Only the digest of a conversation's text reads all its turns in one task, one by one.

NULL roles and texts count as one blank. Turns are ordered by number (NULL first), then role,
the first 100 characters and a hash of the text. Repeated rows are repeated turns.
Rows without ``conv_id`` form one conversation. Other columns are not carried along, and an
empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tardy.llm.turn_paths import ASSISTANT, STATES, USER, Paths, crossing_costs
from tardy.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
#: Turns whose places share the bits above these lie in one part; so many are also solved at once.
PART_BITS = 16
TURNS_AT_ONCE = 1 << PART_BITS
ARROW_TYPES = {"bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64())}


def sort_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at``: ``at`` grows by one from turn to turn within a partition."""
    checkpoint_root(turns.sparkSession)
    filled = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
                          F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 100), F.xxhash64("text"), "copy"]
    return (filled.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
            .withColumn("at", F.monotonically_increasing_id()).checkpoint())


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, at, fault, code`` of sorted turns: the first fault of each, and its code for the repair."""
    end = F.rtrim("text", F.lit(BLANKS))
    digest = F.md5(F.concat("role", F.lit("\0"), "text"))
    slim = turns.select("conv_id", "turn", "at", digest.alias("digest"), F.right(end, F.lit(1)).alias("last"),
                        F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x").alias("initial"))
    firsts = slim.groupBy("conv_id", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    code = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate("initial", "suax", "0123"))
            .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    return (slim.join(firsts, "at", "left").withColumn("fault", fault).withColumn("code", code)
            .select("conv_id", "turn", "at", "fault", "code"))


def _parts(faults: DataFrame) -> DataFrame:
    """One row for up to 65,536 neighbouring turns of a conversation, with their codes in order."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "code")))
    parts = faults.groupBy("conv_id", F.shiftright("at", PART_BITS).alias("part")).agg(
        F.min("at").alias("first_at"), F.array_join(F.transform(ordered, lambda turn: turn["code"]), "").alias("codes"))
    along = Window.partitionBy("conv_id").orderBy("part")
    before = F.lag(F.right("codes", F.lit(1)), 1, "").over(along)
    roles = F.translate(F.concat(before, "codes"), "SUAX0123", "suaxsuax")
    illegal = F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    is_last = F.lead("part").over(along).isNull()
    return parts.select("conv_id", "part", "first_at", illegal.cast("long").alias("illegal"),
                        F.concat("codes", F.when(is_last, "$").otherwise("")).alias("codes"),
                        (is_last & (before == "")).alias("is_whole"))


def _solve(parts: DataFrame, added: str, solve: Callable[..., list[pa.Array]]) -> DataFrame:
    """``parts`` with the columns ``added``, which ``solve`` finds for about :data:`TURNS_AT_ONCE` turns at a time."""
    schema = StructType(parts.schema.fields + StructType.fromDDL(added).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = np.cumsum(pc.binary_length(batch.column("codes")).to_numpy())
            edges = np.flatnonzero(np.diff(turns // TURNS_AT_ONCE, prepend=-1)).tolist()
            for start, stop in zip(edges, [*edges[1:], batch.num_rows]):
                rows = batch.slice(start, stop - start)
                given = [rows.column(name).to_pylist() for name in ("codes", "ends", "start") if name in rows.schema.names]
                yield pa.RecordBatch.from_arrays([*rows.columns, *solve(*given)], schema.names)

    return parts.mapInArrow(run, schema)


def _chain(parts: DataFrame, added: str, link: Callable[[list], list]) -> DataFrame:
    """``parts`` with one more column, which ``link`` finds from the last column of a conversation's parts in order."""
    source, name = parts.columns[-1], added.split()[0]

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        return rows.append_column(name, pa.array(link(rows.column(source).to_pylist()), ARROW_TYPES[added.split()[1]]))

    return parts.groupBy("conv_id").applyInArrow(run, StructType(parts.schema.fields + StructType.fromDDL(added).fields))


def _ends(crossings: list[list[int]]) -> list[list[int]]:
    """Cost to the end of the conversation from each state after each part."""
    ends = [[0] * STATES]
    for costs in reversed(crossings[1:]):
        ends.append((np.array(costs).reshape(STATES, STATES) + ends[-1]).min(axis=1).tolist())
    return ends[::-1]


def _starts(exits: list[list[int]]) -> list[int]:
    """The state before each part."""
    starts = [0]
    for exit_of in exits[:-1]:
        starts.append(exit_of[starts[-1]])
    return starts


def _edit_parts(codes: list[str], ends: list[list[int]], starts: list[int]) -> list[pa.Array]:
    """Audit, cost and edits of every part."""
    paths = Paths(codes, [tuple(end) for end in ends])
    exits = paths.exits()
    costs = [int(paths.costs[first, start]) - end[exits[i, start]]
             for i, (first, start, end) in enumerate(zip(paths.first, starts, ends))]
    sequence, turn, letter, after = paths.edits(starts)
    made = np.isin(letter, (ord("R"), ord("I")))
    columns = [pa.array(turn), pa.array(letter - ord("A")).cast(pa.int32()), pa.array(np.where(made, after, 0)).cast(pa.int32())]
    offsets = np.searchsorted(sequence, np.arange(len(codes) + 1)).astype(np.int32)
    edits = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["turn_at", "letter", "state"]))
    return [pa.array(paths.audits(starts)), pa.array(costs, pa.int64()), edits]


def _repair_parts(faults: DataFrame) -> DataFrame:
    parts = _parts(faults).checkpoint()
    split = _solve(parts.filter("not is_whole"), "crossing array<bigint>", lambda codes: [pa.array(map(crossing_costs, codes))])
    split = _chain(split, "ends array<bigint>", _ends)
    split = _solve(split, "exits array<bigint>",
                   lambda codes, ends: [pa.array(Paths(codes, [tuple(end) for end in ends]).exits().tolist(), pa.list_(pa.int64()))])
    split = _chain(split, "start bigint", _starts).drop("crossing", "exits")
    whole = parts.filter("is_whole").select("*", F.array_repeat(F.lit(0).cast("long"), STATES).alias("ends"), F.lit(0).cast("long").alias("start"))
    return _solve(whole.unionByName(split), "audit string, cost bigint, edits array<struct<turn_at:bigint,letter:int,state:int>>",
                  _edit_parts).checkpoint()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the edits that repair them.

    The report has ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of neighbours whose roles
    may not follow each other (``illegal``), the ``cost`` of the repair and its letters (``audit``).
    The edits have ``conv_id, at, step, edit, fault, turn, role, text``, in the order of
    ``at, step``; without those whose ``edit`` is D they are the repaired turns.
    """
    turns = sort_turns(turns)
    faults = find_faults(turns).checkpoint()
    parts = _repair_parts(faults)
    count = lambda fault: F.count_if(F.col("fault").eqNullSafe(fault)).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = faults.groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "audit"))), lambda part: part["audit"]), "")
    repairs = parts.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    report = counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    edits = parts.select("conv_id", "first_at", F.posexplode("edits").alias("step", "one")).select(
        "conv_id", (F.col("first_at") + F.col("one.turn_at")).alias("at"), "step", F.char(F.col("one.letter") + ord("A")).alias("edit"),
        F.when(F.col("one.state") == USER, "user").when(F.col("one.state") == ASSISTANT, "assistant").alias("new_role"))
    given = turns.join(faults.select("at", "fault"), "at").select(F.col("at").alias("from_at"), "fault", "turn", "role", "text")
    edits = edits.join(given, (F.col("at") == F.col("from_at")) & (F.col("edit") != "I"), "left").select(
        "conv_id", "at", "step", "edit", "fault", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, edits


def digest_conversations(edits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each conversation's repaired turns, as lines ``role:text``.

    A digest has to read its text from the first byte to the last, so a conversation is read by
    one task; it holds one turn at a time. Conversations without a turn have no row.
    """
    lines = edits.filter("edit <> 'D'").select("conv_id", "at", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = StructType([edits.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        for batch in batches:
            ids, found = [], []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if digest is None or conversation != open_id:
                    if digest is not None:
                        ids.append(open_id)
                        found.append(digest.hexdigest())
                    open_id, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(found, pa.string())], schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], schema.names)

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").drop("at", "step").mapInArrow(run, schema)
