"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i takes the i-th golden-ratio point, and the place of
the point among the cumulative targets names its source, so every stretch of the mix holds
the sources near their shares. Sources too small to be hit evenly that way have some slots
of their own besides, at van der Corput points. The slots of a source are ranked, and the
source, its documents in shuffled order laid end to end and read again from the start when
used up, is cut into as many equal blocks: the block of a rank goes to the slot of that
rank. Together the blocks of a source are exactly its target.

A NULL text has no words, a NULL source is a source of its own (the last). Repeated
rows are documents of their own. The shuffle depends on the rows alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: Times a source may be read; its target stops there.
PASSES = 3
#: Words of a slot at most and, in a small corpus, at least; and slots that every source has besides, as far as it has words.
BLOCK_WORDS, LEAST_WORDS = 2048, 64
OWN_SLOTS = 256
GOLDEN_RATIO = (5 ** 0.5 - 1) / 2
#: Parts of the range of points by which slots meet their sources.
CELLS = 4096


def running_start(rows: DataFrame, group: str, chunk: Column, order: list[str], size: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``size`` over all earlier rows of the group as ``name``.

    ``chunk`` cuts a group into consecutive parts, so that a group with most of the
    rows is summed in many tasks.
    """
    cut = rows.withColumn("chunk", chunk)
    parts = cut.groupBy(group, "chunk").agg(F.sum(size).alias("part_size"))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(group).alias("of_group"), F.col("chunk").alias("of_chunk"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("of_group")) & (F.col("chunk") == F.col("of_chunk"))
    return summed.join(parts, same).withColumn(name, F.col("part_start") + F.col("inside")).drop(
        "chunk", "inside", "of_group", "of_chunk", "part_start")


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Words each source gives to the mix, the words of a slot, and the shift of the source's own slots.

    ``sizes`` has one row per source (``source, source_size``). Sources in code point
    order, NULL last, take the ``weights`` in turn. A target over :data:`PASSES` times
    its source's size stops there and the others share the rest by weight. These are the
    targets ``least(PASSES * size, level * weight)`` at the one level that adds up; it
    is found by adding sources in the order in which a rising level would exhaust them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    whole = Window.partitionBy()
    exhausted = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    levels = (sizes.withColumn("place", rank).withColumn("weight", weight)
              .withColumn("full_at", PASSES * F.col("source_size") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(whole))
              .withColumn("level", (F.col("total") - PASSES * F.coalesce(F.sum("source_size").over(exhausted), F.lit(0)))
                          / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(exhausted), F.lit(0.0))))
              .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "place", "level"))).over(whole)["level"]))
    target = F.least(PASSES * F.col("source_size").cast("double"), F.col("level") * F.col("weight"))
    block = F.least(F.lit(BLOCK_WORDS), F.greatest(F.lit(LEAST_WORDS), F.floor(F.col("total") / (1 << 16))))
    return (levels.withColumn("target", target).withColumn("block_words", block.cast("long"))
            .withColumn("shift", F.conv(F.reverse(F.lpad(F.bin(F.col("place").cast("long")), 40, "0")), 2, 10).cast("double") / F.lit(float(1 << 40)))
            .select("source", "source_size", "target", "block_words", "shift"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words, with ``text_hash`` and the shuffle's ``place``."""
    checkpoint_root(documents.sparkSession)
    text_hash = F.xxhash64("text")
    return documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                            text_hash.alias("text_hash"), F.xxhash64(F.lit("mix"), "doc_id", text_hash).alias("place")).checkpoint()


def lay_out(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``, the number of words before each document in its source's shuffled order."""
    return running_start(sized, "source", F.shiftrightunsigned("place", 56).cast("int"), ["place", "doc_id", "text_hash"], "size", "start")


def slots_by_source(targets: DataFrame) -> DataFrame:
    """``source, rank, position``: the slots of the mix, numbered from 0 within their source."""
    spark = targets.sparkSession
    total, block = targets.agg(F.sum("target"), F.max("block_words")).first()
    count = max(1, round((total or 0) / (block or 1)))
    points = spark.range(count).select(((F.col("id") + 0.5) / count).alias("position"), (F.col("id") * GOLDEN_RATIO % 1).alias("point"))
    # Each source has the stretch of [0, 1) between the cumulative targets before and after it.
    high = F.sum("target").over(Window.orderBy("shift")) / F.lit(float(total or 1))
    stretches = targets.select("source", high.alias("high"), (high - F.col("target") / F.lit(float(total or 1))).alias("low"))
    cell = lambda point: F.floor(F.col(point) * CELLS).cast("int")
    stretches = stretches.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    hit = points.withColumn("cell", cell("point")).join(stretches, "cell").filter("point >= low and point < high").select("source", "position")
    even = F.explode(F.sequence(F.lit(0), F.least(F.lit(OWN_SLOTS), F.round("target")).cast("int") - 1))
    own = targets.filter("target >= 0.5").select("source", "shift", F.least(F.lit(OWN_SLOTS), F.round("target")).alias("own"), even.alias("k")).select(
        "source", ((F.col("k") + F.col("shift")) / F.col("own")).alias("position"))
    every = hit.unionByName(own).withColumn("one", F.lit(1))
    ranked = running_start(every, "source", cell("position"), ["position"], "one", "rank")
    return ranked.select("source", F.col("rank").cast("long").alias("rank"), "position")


def mix_schedule(laid: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix: ``position, source, start, doc_id, text_hash, first_word, words``.

    ``laid`` comes from :func:`lay_out`, ``targets`` from :func:`source_targets`. The mix
    runs by ``position`` (0 to 1), then ``source`` and ``start``. A slot that meets
    document borders has a row for each document in it.
    """
    slots = slots_by_source(targets).checkpoint()
    counts = slots.groupBy(F.col("source").alias("counted")).agg(F.count("*").alias("slots"))
    sources = targets.join(counts, F.col("source").eqNullSafe(F.col("counted"))).select(
        F.col("source").alias("of_source"), "source_size", F.round("target").cast("long").alias("wanted"),
        (F.round("target") / F.col("slots")).alias("width"), "slots").checkpoint()  # written, so that Spark can split a large source
    # Places are counted over all passes through a source; block number k ends where the next one starts.
    edge = lambda k: F.round(k * F.col("width")).cast("long")
    around = F.sequence(F.greatest(F.lit(0), F.floor(F.col("from") / F.col("width")) - 1),
                        F.least(F.col("slots") - 1, F.floor(F.col("to") / F.col("width")) + 1))
    blocks = (laid.filter("size > 0").join(sources, F.col("source").eqNullSafe(F.col("of_source")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
              .withColumn("from", F.col("pass") * F.col("source_size") + F.col("start"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("wanted"))).filter(F.col("from") < F.col("to"))
              .withColumn("block", F.explode(around))
              .withColumn("first", F.greatest("from", edge(F.col("block")))).withColumn("last", F.least("to", edge(F.col("block") + 1)))
              .filter(F.col("first") < F.col("last")))
    slots = slots.select(F.col("source").alias("slot_source"), F.col("rank").alias("slot"), "position")
    return blocks.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot"))).select(
        "position", "source", "start", "doc_id", "text_hash", (F.col("first") - F.col("from")).alias("first_word"),
        (F.col("last") - F.col("first")).alias("words"))


def mix_sources(documents: DataFrame, weights: list[float]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All documents laid out by source, the targets of the sources, and the schedule of the mix."""
    sized = document_sizes(documents)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights).checkpoint()
    laid = lay_out(sized)
    return laid, targets, mix_schedule(laid, targets)


def taken_words(laid: DataFrame, targets: DataFrame, schedule: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document; ``taken`` counts repeats."""
    taken = schedule.groupBy(F.col("source").alias("in_source"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    sources = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    here = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("start") == F.col("at")) & (F.col("size") > 0)
    return (laid.join(taken, here, "left").join(sources, F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame, weights: list[float]) -> DataFrame:
    """``documents`` in the order of the mix: each whole text once for every time the mix starts it.

    Documents that the mix does not start are left out, as are those without words.
    """
    _, _, schedule = mix_sources(documents, weights)
    # Equal rows start side by side; each of them has starts of its own, so their number is shared out evenly.
    starts = schedule.filter("first_word = 0").groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.count("*").alias("copies"), F.min("position").alias("first"), F.max("position").alias("last"))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    repeats = Window.partitionBy("doc_id", "text_hash")
    joined = rows.join(starts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    turn = F.row_number().over(repeats.orderBy(F.xxhash64("row"))) - 1
    own = F.floor((F.col("copies") + F.count("*").over(repeats) - 1 - turn) / F.count("*").over(repeats))
    # Copies of a row lie evenly between its first and its last place in the mix.
    copy = F.posexplode(F.sequence(F.lit(1), "own")).alias("number", "copy")
    placed = joined.withColumn("own", own).filter("own > 0").select("row", "first", "last", "own", copy)
    step = (F.col("last") - F.col("first")) / F.greatest(F.lit(1), F.col("own") - 1)
    return placed.orderBy(F.col("first") + F.col("number") * step).select("row.*")
