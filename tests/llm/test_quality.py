import os

import numpy as np

from pyspark.sql import functions as F

from tardy.llm import quality
from tests.llm.corpora import documents


def test_accuracies_are_recovered_from_votes():
    rng = np.random.default_rng(1)
    truth, right = rng.random(5000) < 0.7, [0.95, 0.8, 0.8, 0.75, 0.6]
    said = ["".join("+" if t == (rng.random() < p) else "-" for p in right) for t in truth]
    counts = {s: said.count(s) for s in set(said)}
    good = quality.fit_labellers(counts)
    agreed = np.mean([(good[s] > 0.5) == t for s, t in zip(said, truth)])
    best = np.mean([(s[0] == "+") == t for s, t in zip(said, truth)])
    assert agreed >= best - 0.005


def test_scores_agree_with_held_labels(spark, root):
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality.score_quality(docs).join(labels, "doc_id")
    right, total = found.agg(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right / total > 0.95


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "A good sentence. And another one.", "A good sentence. And another one."])
    rows = {r["doc_id"]: r for r in quality.score_quality(docs).collect()}
    assert rows[0]["score"] == rows[1]["score"] == 0 and rows[2]["score"] == rows[3]["score"]
    assert quality.score_quality(docs.filter("doc_id < 0")).count() == 0


def test_scorer_is_fitted_without_ids_and_among_many_copies(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    copies = docs.limit(1).crossJoin(spark.range(2000)).select(docs.columns)
    for rows in (docs.withColumn("doc_id", F.lit(None).cast("bigint")), docs.union(copies)):
        scores = quality.score_quality(rows, sample=50).agg(F.count_distinct("score"), F.min("score"), F.max("score")).first()
        assert scores[0] > 50 and scores[1] < 0.4 and scores[2] > 0.6
