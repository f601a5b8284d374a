"""URL filtering by host and path rules, as a sort-merge range join.

A host's canonical key lists its labels from the top-level domain down, so a
rule covers one interval of keys: its host and all subdomains.  URLs and rules
are dealt into key ranges, sorted, and swept once; a stack holds the rules
whose interval is open, the most specific on top.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"
BOUND_SAMPLE = 20_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by NUL: a parent's key is a prefix of its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\0"), F.lit("\0"))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """One row per page: id, host, path, the deciding rule (host + path) and its verdict.

    ``rules`` has host, path and verdict.  A rule fits a URL whose host is the
    rule's or a subdomain of it and whose path starts with the rule's path; of
    several, the longest host decides, then the longest path, then the verdict
    that sorts last (block over allow).  Without a fitting rule, ``rule`` is null
    and ``verdict`` is ``default``.  Null URLs and URLs without ``://`` have an
    empty host and path.  Repeated pages each keep their row; other columns are
    ignored; rules with a null field are dropped.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # The hash part spreads one host's pages over several ranges.
    place = F.concat(host_key(F.col("host")), F.lit(AFTER_ALL), F.hex(F.xxhash64("path", "id")))
    urls = urls.withColumn("place", place)
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(urls, ranges)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return places.map(lambda p: bisect_right(bounds, p)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: list(range(bisect_left(bounds, k), bisect_right(bounds, k + AFTER_ALL * 2) + 1)))

    id_type = dict(urls.dtypes)["id"]
    sides = urls.select(range_of("place").alias("part"), host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"),
                        "id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    opened = rules.dropna(subset=["host", "path", "verdict"]).select(
        host_key(F.translate("host", UPPER, LOWER)).alias("key"), F.translate("host", UPPER, LOWER).alias("host"),
        "path", "verdict").distinct()
    sides = sides.unionByName(opened.select(
        F.explode(ranges_of("key")).alias("part"), "key", F.lit(0).alias("is_url"),
        F.lit(None).cast(id_type).alias("id"), "host", "path", "verdict"))
    swept = (sides.repartition(ranges, "part").sortWithinPartitions("part", "key", "is_url")
             .mapInArrow(_sweeper(default), f"id {id_type}, host string, path string, rule string, verdict string"))
    return swept.withColumnRenamed("id", id_col)


def _range_bounds(urls: DataFrame, ranges: int) -> list[str]:
    """Cut points of about equal ranges, from a bounded random sample; they steer balance, not results."""
    total = urls.count()
    share = min(1.0, BOUND_SAMPLE / max(total, 1))
    drawn = sorted(r.place for r in urls.select("place").sample(share, seed=7).limit(2 * BOUND_SAMPLE).collect())
    return sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []


def _sweeper(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # of (key, [(path, verdict, rule)]), outermost first
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in ("part", "key", "is_url", "host", "path", "verdict")}
            keep, rules, verdicts = [], [], []
            for i, key in enumerate(cols["key"]):
                if cols["part"][i] != part:
                    part, stack = cols["part"][i], []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                host, path = cols["host"][i], cols["path"][i]
                if not cols["is_url"][i]:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, cols["verdict"][i], host + path))
                    continue
                fits = next((max(f, key=lambda r: (len(r[0]), r[1])) for _, level in reversed(stack)
                             if (f := [r for r in level if path.startswith(r[0])])), (None, default, None))
                keep.append(i)
                rules.append(fits[2])
                verdicts.append(fits[1])
            taken = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken.column("id"), taken.column("host"), taken.column("path"),
                 pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"])
    return sweep
