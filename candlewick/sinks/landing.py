"""The landing table: a keyed buffer where stored rows and the first arrival win."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.incremental import first_per_key

log = logging.getLogger(__name__)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Target rows plus batch rows whose key is new; ``inserted`` marks the added rows.

    Among batch rows sharing a key the smallest ``order`` wins; a key already
    in the target keeps the stored row.  The first-row pick is one
    partial-friendly aggregate, and the check against stored keys an anti join.
    """
    cols = target.columns
    firsts = first_per_key(batch.select(*cols, order), keys, order).drop(order)
    added = firsts.join(target.select(*keys), keys, "left_anti").select(*cols)
    return target.withColumn("inserted", F.lit(False)).unionByName(added.withColumn("inserted", F.lit(True)))


def report_inserted(added: DataFrame) -> int:
    """Log how many rows were inserted and warn when there were none."""
    n = added.count()
    if n == 0:
        log.warning("landing insert: no new rows")
    else:
        log.info("landing insert: %d rows inserted", n)
    return n
