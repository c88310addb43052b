"""Small document tables made up for the tests, with odd rows."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, schema=SCHEMA, **columns):
    """One row per text; a text may be a pair (doc_id, text)."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        rows.append((doc_id, text, columns.get("lang", "en"), columns.get("source", f"s{i % 3}"), len(text or "")))
    return spark.createDataFrame(rows, schema).repartition(3)


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))
