"""Staging tables that grow and shrink in place, kept by a manifest.

A live folder holds the rows of its tables in batches, one folder of Parquet files each,
and numbered manifests that list the batches in force together with the topic offsets they
cover. Writing the next manifest is the commit: it adds new batches, leaves out expired ones
and moves the offsets on in one step, so a reader or a repeated run sees all of a change or
nothing of it. No file is changed or deleted. Batches outside the newest manifest
(:func:`unlisted_batches`) may be removed once nobody reads them.

A manifest has one entry per batch within the retention time and one offset per topic
partition, so it stays small however many rows there are. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.sources import store

MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Batch:
    """A folder of rows: the microseconds of its first and last staging time, and whether rows without one exist."""

    path: str
    first: int | None
    last: int | None
    undated: bool


@dataclass(frozen=True)
class Manifest:
    """The batches in force by table, and the first offset not yet consumed by topic and partition."""

    version: int = 0
    tables: dict[str, list[Batch]] = field(default_factory=dict)
    offsets: dict[str, dict[int, int]] = field(default_factory=dict)


def _path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/{MANIFESTS}/{version:010d}.json"


def read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """The newest manifest of a live folder, None if it has none yet."""
    newest = max((int(name[:-5]) for name in store.names(spark, f"{folder.rstrip('/')}/{MANIFESTS}")
                  if name.endswith(".json")), default=None)
    if newest is None:
        return None
    stored = json.loads(store.read_text(spark, _path(folder, newest)))
    return Manifest(stored["version"], {name: [Batch(**b) for b in batches] for name, batches in stored["tables"].items()},
                    {topic: {int(p): o for p, o in ends.items()} for topic, ends in stored["offsets"].items()})


def commit(spark: SparkSession, folder: str, manifest: Manifest) -> Manifest:
    """Put ``manifest`` in force as the next version."""
    following = replace(manifest, version=manifest.version + 1)
    store.write_new_text(spark, _path(folder, following.version), json.dumps(asdict(following), indent=1))
    return following


def describe(spark: SparkSession, path: str) -> Batch | None:
    """The batch at ``path``, None if it has no rows."""
    at = F.unix_micros("ingested_at")
    rows, first, last, dated = spark.read.parquet(path).agg(F.count("*"), F.min(at), F.max(at), F.count("ingested_at")).first()
    return Batch(path, first, last, dated < rows) if rows else None


def add_batch(rows: DataFrame, folder: str, name: str) -> list[Batch]:
    """Write ``rows`` as a batch of the table ``name``; it counts only once a manifest lists it."""
    path = f"{folder.rstrip('/')}/{name}/batch={uuid.uuid4().hex}"
    rows.write.parquet(path)
    found = describe(rows.sparkSession, path)
    return [found] if found else []


def read_rows(spark: SparkSession, manifest: Manifest, name: str, schema: T.StructType) -> DataFrame:
    """The rows of a table as of ``manifest``."""
    paths = [batch.path for batch in manifest.tables.get(name, [])]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def expire(spark: SparkSession, folder: str, manifest: Manifest, cutoff: dt.datetime, schemas: dict[str, T.StructType]) -> Manifest:
    """``manifest`` without rows of the tables in ``schemas`` staged strictly before ``cutoff``; rows without a time stay.

    Batches on one side of the cutoff are kept or left out unread. Only those it divides are
    written anew, and batches of one run never are, since their rows share a staging time.
    """
    edge = round((cutoff - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    tables = dict(manifest.tables)
    for name, batches in tables.items():
        if name not in schemas:
            continue
        expired = [b for b in batches if b.first is not None and b.first < edge]
        divided = [b for b in expired if b.undated or b.last >= edge]
        tables[name] = [b for b in batches if b not in expired]
        if divided:
            rows = read_rows(spark, replace(manifest, tables={name: divided}), name, schemas[name])
            late = F.unix_micros("ingested_at") >= edge
            tables[name] += add_batch(rows.filter(late | F.col("ingested_at").isNull()), folder, name)
    return replace(manifest, tables=tables)


def unlisted_batches(spark: SparkSession, folder: str) -> list[str]:
    """Batch folders that the newest manifest does not list: expired, empty, or left by a failed run."""
    manifest = read_manifest(spark, folder) or Manifest()
    listed = {batch.path for batches in manifest.tables.values() for batch in batches}
    found = [f"{folder.rstrip('/')}/{name}/{batch}" for name in manifest.tables
             for batch in store.names(spark, f"{folder.rstrip('/')}/{name}")]
    return sorted(path for path in found if path not in listed)
