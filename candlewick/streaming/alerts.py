"""One alert per bar, the first time the feed shows it with a sharp move."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import BAR_KEY
from candlewick.sources.payloads import payload_bars

ALERT_SCHEMA = "date date, asset string, market string, payload_id long, alerted_at timestamp_ntz, open decimal(18,8), close decimal(18,8), direction string"


def sharp_bars(payloads: DataFrame, percent: int = 10) -> DataFrame:
    """Payload bars whose close lies at least ``percent`` percent of the open away from it, compared exactly."""
    bars = payload_bars(payloads, "valid", ("payload_id", "received_at"))
    sharp = (F.col("open") > 0) & (F.col("close") > 0) & (F.abs(F.col("close") - F.col("open")) * 100 >= F.col("open") * percent)
    direction = F.when(F.col("close") > F.col("open"), "up").otherwise("down")
    return bars.filter(sharp).select(*BAR_KEY, "payload_id", F.col("received_at").alias("alerted_at"), "open", "close", direction.alias("direction"))


def alert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Store each batch's new alerts: the earliest payload of every bar without an alert from an earlier batch.

    A batch that is run again after a failure replaces what it had stored, so no alert is repeated or missed.
    """
    rest = ["payload_id", "alerted_at", "open", "close", "direction"]

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(*BAR_KEY).agg(F.min(F.struct(*rest)).alias("a")).select(*BAR_KEY, "a.*")
        if batch_id:
            stored = batch.sparkSession.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(path)
            first = first.join(stored.filter(F.col("batch_id") < batch_id), BAR_KEY, "left_anti")
        first.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write
