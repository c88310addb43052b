"""Feed requests and fetching.

``request_plan`` builds one request per station and instant for the plan
of the following hour, plus one recent-changes request per station.
``fetch`` performs the HTTP requests on the executors with
``mapInPandas``: the requests are spread over ``partitions`` tasks (default:
one for each core). Each task keeps to a request rate, tries again what may pass,
and keeps status, body or transport error for every request. No response
passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.feed_xml import STOP
from tardy.functions.times import FEED_ZONE, instant_to_local

Transport = Callable[[str, dict], tuple]

RESPONSE_SCHEMA = ("request_id long, station_eva long, feed string, url string, "
                   "requested_at timestamp, status int, body string, error string, attempts int")
#: Statuses of a service that is busy or down for a while.
PASSING = frozenset({408, 425, 429, 500, 502, 503, 504})


def request_plan(stations: DataFrame, times: Sequence[dt.datetime], zone: str = FEED_ZONE) -> DataFrame:
    """Plan requests for the hour after each instant, and one change request per station.

    The instant is shifted by one hour first and then converted to local
    time, so the requested hour is right across clock changes.  The list of
    instants is a parameter, spread onto every station with ``explode``.
    """
    instants = sorted({t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc) for t in times})
    at = F.explode(F.array(*[F.lit(t).cast("timestamp") for t in instants])) if instants else None
    eva = F.col("eva").cast("bigint")
    plans = None
    if at is not None:
        local = instant_to_local(F.timestamp_add("HOUR", F.lit(1), F.col("at")), zone)
        plans = stations.select(eva.alias("eva"), at.alias("at")).select(
            "eva", F.lit("plan").alias("feed"), "at",
            F.format_string("plan/%d/%s/%s", F.col("eva"), F.date_format(local, "yyMMdd"),
                            F.date_format(local, "HH")).alias("path"))
    changes = stations.select(eva.alias("eva")).select(
        "eva", F.lit("rchg").alias("feed"), F.lit(None).cast("timestamp").alias("at"),
        F.format_string("rchg/%d", F.col("eva")).alias("path"))
    return changes if plans is None else plans.unionByName(changes)


def http_transport(timeout: float = 30.0) -> Transport:
    """A transport for ``fetch``: GET returning (status, body, error)."""
    def get(url: str, headers: dict) -> tuple:
        import urllib.error
        import urllib.request
        request = urllib.request.Request(url, headers={"Accept": "application/xml", **headers})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace"), None
        except (urllib.error.URLError, OSError) as err:
            return None, None, str(getattr(err, "reason", err))
    return get


@dataclass(frozen=True)
class FetchPolicy:
    """How one task treats the service: its request rate, and how often and how patiently it tries again."""

    attempts: int = 4
    first_pause: float = 1.0
    requests_per_second: float | None = None


def patient(send: Transport, policy: FetchPolicy, clock: Callable[[], float] = time.monotonic,
            sleep: Callable[[float], None] = time.sleep) -> Callable[[str, dict], tuple]:
    """A transport that keeps to ``policy`` and returns (status, body, error, attempts).

    Only outcomes that may pass are tried again: no answer, and the statuses of :data:`PASSING`.
    Pauses double each time. An exception of ``send`` counts as no answer.
    """
    gap = 1 / policy.requests_per_second if policy.requests_per_second else 0.0
    free_at = clock()

    def get(url: str, headers: dict) -> tuple:
        nonlocal free_at
        for attempt in range(1, policy.attempts + 1):
            if (wait := free_at - clock()) > 0:
                sleep(wait)
            free_at = clock() + gap
            try:
                status, body, error = send(url, headers)
            except Exception as err:
                status, body, error = None, None, f"{type(err).__name__}: {err}"
            if attempt == policy.attempts or not (status is None or status in PASSING):
                return status, body, error, attempt
            free_at = max(free_at, clock() + policy.first_pause * 2 ** (attempt - 1))

    return get


def fetch(requests: DataFrame, base_url: str, transport: Transport | None = None, partitions: int | None = None,
          token: str | None = None, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Fetch every request (columns ``eva, feed, path`` and optional ``request_id``) with the bearer ``token``.

    A path may also be a whole url. Returns one row per request with its last status, body or
    error, the time of that answer and the number of attempts; failures stay as rows.
    """
    send, base = transport or http_transport(), base_url.rstrip("/")
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    if "request_id" not in requests.columns:
        requests = requests.withColumn("request_id", F.monotonically_increasing_id())
    cols = requests.select(F.col("request_id").cast("long"), F.col("eva").cast("long").alias("station_eva"),
                           "feed", "path")
    cols = cols.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)
    names = [field.split()[0] for field in RESPONSE_SCHEMA.split(", ")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = patient(send, policy)
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False):
                url = rec.path if "://" in rec.path else f"{base}/{rec.path}"
                status, body, error, attempts = get(url, headers)
                out.append((rec.request_id, rec.station_eva, rec.feed, url, pd.Timestamp.now("UTC"), status, body, error, attempts))
            yield pd.DataFrame(out, columns=names).astype({"status": "Int32", "request_id": "int64", "station_eva": "int64"})

    return cols.mapInPandas(run, RESPONSE_SCHEMA)


def read_stop_files(spark, path: str) -> DataFrame:
    """Stop elements of saved feed responses (XML files), one row per ``<s>``.

    Spark's XML source splits the files by the ``s`` row tag, so a folder of
    responses is read in parallel; the schema is explicit, which keeps digit
    strings such as train numbers and times as text.
    """
    stops = (spark.read.format("xml").option("rowTag", "s").option("attributePrefix", "_")
             .schema(STOP).load(path))
    return stops.select(
        F.col("_id").alias("stop_id"), F.col("_eva").alias("eva"),
        F.col("tl._c").alias("c"), F.col("tl._f").alias("f"), F.col("tl._n").alias("n"),
        F.col("dp._pt").alias("pt"), F.col("dp._ct").alias("ct"),
        F.try_element_at(F.col("dp.m"), F.lit(-1))["_c"].alias("code"))
