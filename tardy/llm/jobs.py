"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import decontaminate, language, licenses, line_rules, main_text, mixing, packing, quality, repeats, ring, simhash
from tardy.sources.tables import read_table

SHARDS = 24
#: Weights of the sources of a mix, in turn.
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document that is one, and the licences its lines name."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in 400-byte strings that occur again, and the digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a scorer trained on weak labels."""
    return quality.score_quality(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that occur in benchmark items in runs of ten, and those items."""
    found = decontaminate.find_benchmark_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    pairs = F.aggregate(F.transform("hit_runs", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "n_words", pairs.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_runs") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of fitting."""
    documents = read_table(spark, root, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    return language.identify_languages(documents, documents.filter("not held_out"), ["doc_id", "held_out"])


def line_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_rules.apply_rules(read_table(spark, root, "documents")).drop("text")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; the shards' numbers of documents differ by one at most."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = read_table(spark, root, "documents").select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return ring.assign_shards(rows, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                                   F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    sized, targets, schedule = mixing.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS)
    return mixing.taken_words(sized, targets, schedule)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut into pieces that fill training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
