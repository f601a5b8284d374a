"""Fetching one API payload per listed pair through a caller-supplied function.

The fetch runs on executors with ``mapInPandas`` over a pair list spread
across tasks; HTTP clients and API keys stay with the caller.  Results are
written once, so later actions read the stored responses and never fetch
again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "asset string, market string, fetched_at timestamp_ntz, http_status int, body string, error string"


def distinct_pairs(pair_list: DataFrame) -> DataFrame:
    """Listed pairs with both codes present, trimmed and upper-cased, once each."""
    return (
        pair_list.select(
            F.upper(F.trim("from_currency")).alias("asset"),
            F.upper(F.trim("to_currency")).alias("market"),
        )
        .filter(F.col("asset").isNotNull() & F.col("market").isNotNull() & (F.col("asset") != ""))
        .distinct()
    )


def fetch_payloads(
    pairs: DataFrame,
    fetch: Callable[[str, str], tuple[int, str | None]],
    partitions: int | None = None,
) -> DataFrame:
    """One response row per pair: ``fetch(asset, market)`` returns (http_status, body).

    A fetch that raises is recorded with its error text instead of failing
    the whole job, so one bad pair does not cost every other fetch.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for asset, market in zip(batch["asset"], batch["market"]):
                stamp = pd.Timestamp.now(tz="UTC").tz_localize(None)
                try:
                    status, body = fetch(asset, market)
                    out.append((asset, market, stamp, int(status), body, None))
                except Exception as exc:
                    out.append((asset, market, stamp, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["asset", "market", "fetched_at", "http_status", "body", "error"])

    spread = pairs.repartition(partitions) if partitions else pairs.repartition("asset", "market")
    return spread.mapInPandas(run, FETCH_SCHEMA)


def store_responses(responses: DataFrame, path: str, most_failed: float = 0.0) -> DataFrame:
    """Write the fetched responses once and return them read back from storage.

    Raises when more than the share ``most_failed`` of the fetches failed, that is,
    raised an error or got an HTTP status of 400 or more.  All responses stay stored.
    """
    responses.write.mode("overwrite").parquet(path)
    saved = responses.sparkSession.read.parquet(path)
    failed = F.col("error").isNotNull() | (F.col("http_status") >= 400)
    total, bad = saved.agg(F.count(F.lit(1)), F.count_if(failed)).first()
    if bad > most_failed * total:
        raise RuntimeError(f"{bad} of {total} fetches failed; their responses are in {path}")
    return saved
