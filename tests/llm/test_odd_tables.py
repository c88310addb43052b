"""Every operator on rows made up for the test: NULLs, repeats, extra columns named like inner ones."""

import pytest
from pyspark.sql import functions as F

from tardy.llm import decontaminate, language, licenses, line_rules, mixing, quality, repeats, ring, simhash

from .corpora import SCHEMA

ROWS = [(1, "one two three four", "en", "web", 18), (1, "one two three four", "en", "web", 18), (None, None, None, None, None),
        (2, "", "en", None, 0), (3, " \n\t", None, "web", 3), (None, "eins zwei drei", "de", "web", None)]
INNER = ["of", "count", "row", "document", "size", "place", "start", "chunk", "block", "hash", "id", "text_hash", "print", "root", "rest",
         "whole", "lang_pred", "score", "label", "shard", "slot", "copies", "dotted.name"]
ITEMS = "item_id string, text string"

WHOLE = {
    "repeats": repeats.remove_repeats,
    "near_duplicates": simhash.near_duplicate_groups,
    "licenses": licenses.scan_licenses,
    "line_rules": line_rules.apply_rules,
    "quality": quality.score_quality,
    "shards": lambda docs: ring.assign_shards(docs, 5),
    "benchmark": lambda docs: decontaminate.find_benchmark_words(docs, docs.sparkSession.createDataFrame([(None, None)], ITEMS)),
}
FILTERS = {
    "language": (language.drop_unidentified, 3),
    "near_duplicates": (simhash.drop_near_duplicates, 3),
    "benchmark": (lambda docs: decontaminate.remove_benchmark_passages(
        docs, docs.sparkSession.createDataFrame([("i", "eins zwei drei")], ITEMS)), 5),
    "mix": (lambda docs: mixing.mixed_documents(docs, [1.0]), 3),
}


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, SCHEMA).select("*", *[F.lit(i).alias(name) for i, name in enumerate(INNER)])


@pytest.mark.parametrize("name", WHOLE)
def test_every_row_gets_a_result(odd, name):
    assert WHOLE[name](odd).count() == len(ROWS)
    assert WHOLE[name](odd.filter("false")).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_all_columns(odd, name):
    stage, kept = FILTERS[name]
    found = stage(odd)
    assert found.columns == odd.columns and found.count() == kept
    assert {r["dotted.name"] for r in found.collect()} == {len(INNER) - 1}
    assert stage(odd.filter("false")).count() == 0
