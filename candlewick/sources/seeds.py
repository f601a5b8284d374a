"""Seed CSV files: one pair per file, named ``seeds/<asset>/currency_daily_<asset>_<market>.csv``.

Files are read whole (``wholetext``) so that every line keeps its line
number; each file holds one pair's daily history, so a file is small and
the read still spreads across files.  Fields are then parsed with
``from_csv`` against an explicit schema — nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.numeric import parse_decimal
from candlewick.functions.strings import strip_one_cr
from candlewick.schemas import PRICE, SEED_CSV_SCHEMA, SEED_HEADER, VOLUME

# <asset> directory, then currency_daily_<asset>_<market>.csv
SEED_PATH = r"([^/]+)/currency_daily_[^/]*_([^_/]+)\.csv$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TEXT_FIELDS = [f.name for f in SEED_CSV_SCHEMA.fields]


def pair_from_path(seed_file: Column) -> tuple[Column, Column]:
    """Upper-cased (asset, market) named by a seed file path; null when it does not match."""
    asset = F.regexp_extract(seed_file, SEED_PATH, 1)
    market = F.regexp_extract(seed_file, SEED_PATH, 2)
    return (
        F.when(asset != "", F.upper(asset)),
        F.when(market != "", F.upper(market)),
    )


def parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def type_seed_lines(lines: DataFrame) -> DataFrame:
    """Typed seed rows from text lines (seed_file, line_no, timestamp, five measures).

    One trailing carriage return is removed from each field; a field that is
    not an ISO date or a decimal number becomes null.  The pair comes from
    the file path.  Repeated lines stay as separate rows.
    """
    clean = {c: strip_one_cr(F.col(c)) for c in TEXT_FIELDS}
    asset, market = pair_from_path(F.col("seed_file"))
    return lines.select(
        "seed_file",
        F.col("line_no").cast("int").alias("line_no"),
        parse_iso_date(clean["timestamp"]).alias("date"),
        parse_decimal(clean["open"], PRICE).alias("open"),
        parse_decimal(clean["high"], PRICE).alias("high"),
        parse_decimal(clean["low"], PRICE).alias("low"),
        parse_decimal(clean["close"], PRICE).alias("close"),
        parse_decimal(clean["volume"], VOLUME).alias("volume"),
        asset.alias("asset"),
        market.alias("market"),
    )


def seed_bars(lines: DataFrame) -> DataFrame:
    """Typed seed rows in the bar layout (date, five measures, asset, market)."""
    return type_seed_lines(lines).select("date", "open", "high", "low", "close", "volume", "asset", "market")


def read_seed_lines(spark: SparkSession, root: str, check_header: bool = True) -> DataFrame:
    """Every line of every ``*.csv`` under ``root`` after the header, as text fields.

    With ``check_header`` a file whose first line is not the seed header
    fails the read, since fields are mapped by position.

    ``seed_file`` is the path relative to ``root``; ``line_no`` counts from 1,
    the header being line 1.  Fields are split with ``from_csv`` using the
    seed schema, all as text.
    """
    anchor = root.rstrip("/").split(":", 1)[-1] + "/"
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    rel = F.substring(F.col("path"), F.instr(F.col("path"), anchor) + len(anchor), 1 << 20)
    if check_header:
        first_line = strip_one_cr(F.substring_index(F.col("value"), "\n", 1))
        bad = files.filter(first_line != SEED_HEADER).select(rel.alias("seed_file")).limit(1).collect()
        if bad:
            raise ValueError(f"seed file {bad[0]['seed_file']} does not start with the header {SEED_HEADER}")
    lines = files.select(rel.alias("seed_file"), F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    lines = lines.filter((F.col("pos") > 0) & (F.col("line") != ""))
    csv_schema = ", ".join(f"`{f}` string" for f in TEXT_FIELDS)
    fields = F.from_csv(F.col("line"), csv_schema, {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return lines.select(
        "seed_file",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        *[fields[c].alias(c) for c in TEXT_FIELDS],
    )
