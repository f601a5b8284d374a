"""Raw API payloads: classification, validation and flattening into daily bars.

A good body looks like::

    {"Meta Data": {"2. Digital Currency Code": "AAA", "4. Market Code": "GBP", ...},
     "Time Series (Digital Currency Daily)": {
         "2024-01-01": {"1. open": "10.00000000", "2. high": "...", "3. low": "...",
                        "4. close": "...", "5. volume": "..."}, ...}}

The body is parsed once with ``from_json`` into maps; everything after that is
column expressions and higher-order functions, so a payload never leaves the
JVM.  ``from_json`` keeps both copies of a date key repeated inside one body,
so the later copy is selected explicitly, as a JSON object reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import PRICE, VOLUME

META = "Meta Data"
SERIES = "Time Series (Digital Currency Daily)"
ASSET_CODE = "2. Digital Currency Code"
MARKET_CODE = "4. Market Code"
# Measure keys inside one day's object, in the vendor's numbering.
MEASURE_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
# Top-level keys of the vendor's rate-limit and error responses.
NOTE, INFORMATION, ERROR_MESSAGE = "Note", "Information", "Error Message"
MAX_CODE_LENGTH = 10

BODY_SCHEMA = T.StructType(
    [
        T.StructField(META, T.MapType(T.StringType(), T.StringType())),
        T.StructField(SERIES, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    ]
)

# Payload outcomes, in the order they are tested: the first that matches wins.
OUTCOMES = [
    "null_body",
    "not_json",
    "note",
    "information",
    "error_message",
    "bad_structure",
    "bad_value",
    "long_code",
    "empty_series",
    "ok",
]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# The five measures joined by '|' must read as five decimal numbers.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
FIVE_NUMBERS = "^" + r"\|".join([_NUMBER] * len(MEASURE_KEYS)) + "$"


def _day_is_good(entry: Column) -> Column:
    """An ISO date key and all five measures present as decimal text (one regex per day)."""
    key, day = entry["k"], entry["v"]
    values = [day[k] for k in MEASURE_KEYS.values()]
    cond = key.rlike(ISO_DATE) & F.try_to_date(key, "yyyy-MM-dd").isNotNull() & day.isNotNull()
    for v in values:
        cond = cond & v.isNotNull()
    cond = cond & F.concat_ws("|", *values).rlike(FIVE_NUMBERS)
    return F.coalesce(cond, F.lit(False))


def parse_payloads(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add parsed fields and verdicts to every payload row.

    Added columns: ``asset``/``market`` (metadata codes as given), ``days``
    (array of (k, v, i) day entries, a repeated date keeping its later copy),
    ``structure_ok``, ``values_ok``, ``outcome`` (see ``OUTCOMES``),
    ``accepted`` (structure and values good; code length not checked) and
    ``valid`` (accepted, and the asset code at most 10 characters).
    """
    b = F.col(body)
    parsed = payloads.withColumns(
        {
            "_keys": F.json_object_keys(b),
            "_json": F.from_json(b, BODY_SCHEMA),
        }
    )
    entries = F.transform(
        F.map_entries(F.col("_json")[SERIES]),
        lambda e, i: F.struct(e["key"].alias("k"), e["value"].alias("v"), i.alias("i")),
    )
    parsed = parsed.withColumns(
        {
            "asset": F.col("_json")[META][ASSET_CODE],
            "market": F.col("_json")[META][MARKET_CODE],
            "_entries": entries,
        }
    )
    # A date key repeated inside one body keeps its later copy.  Repeats are
    # rare, so the pairwise scan runs only for bodies that have one.
    later_copies = F.filter(
        F.col("_entries"),
        lambda x: ~F.exists(F.col("_entries"), lambda y: (y["k"] == x["k"]) & (y["i"] > x["i"])),
    )
    repeats = F.size(F.array_distinct(F.transform(F.col("_entries"), lambda e: e["k"]))) < F.size(F.col("_entries"))
    days = F.when(repeats, later_copies).otherwise(F.col("_entries"))
    is_object = F.col("_keys").isNotNull()
    structure_ok = (
        is_object & F.col("asset").isNotNull() & F.col("market").isNotNull() & F.col("_entries").isNotNull()
    )
    # Checked on the surviving copies: an earlier copy of a repeated date is never read.
    values_ok = F.coalesce(F.forall(days, _day_is_good), F.lit(False))
    long_code = (F.length("asset") > MAX_CODE_LENGTH) | (F.length("market") > MAX_CODE_LENGTH)

    def has_key(k: str) -> Column:
        return F.coalesce(F.array_contains(F.col("_keys"), k), F.lit(False))

    outcome = (
        F.when(b.isNull(), "null_body")
        .when(~is_object, "not_json")
        .when(has_key(NOTE), "note")
        .when(has_key(INFORMATION), "information")
        .when(has_key(ERROR_MESSAGE), "error_message")
        .when(~structure_ok, "bad_structure")
        .when(~values_ok, "bad_value")
        .when(long_code, "long_code")
        .when(F.size("_entries") == 0, "empty_series")
        .otherwise("ok")
    )
    accepted = structure_ok & values_ok
    return parsed.withColumns(
        {
            "days": days,
            "structure_ok": structure_ok,
            "values_ok": values_ok,
            "outcome": outcome,
            "accepted": accepted,
            "valid": accepted & (F.length("asset") <= MAX_CODE_LENGTH),
        }
    ).drop("_keys", "_json", "_entries")


def _bar_fields(day: Column) -> list[Column]:
    """Typed bar fields of a day entry from an accepted payload (its text is already validated)."""
    values = day["v"]
    return [
        F.to_date(day["k"]).alias("date"),
        values[MEASURE_KEYS["open"]].try_cast(PRICE).alias("open"),
        values[MEASURE_KEYS["high"]].try_cast(PRICE).alias("high"),
        values[MEASURE_KEYS["low"]].try_cast(PRICE).alias("low"),
        values[MEASURE_KEYS["close"]].try_cast(PRICE).alias("close"),
        values[MEASURE_KEYS["volume"]].try_cast(VOLUME).alias("volume"),
    ]


def payload_bars(payloads: DataFrame, require: str = "valid", keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One bar per day entry of each payload passing ``require`` (``valid`` or ``accepted``).

    Columns: the ``keep`` columns, then date, the five measures, asset, market.
    """
    return parsed_bars(parse_payloads(payloads), require, keep)


def parsed_bars(parsed: DataFrame, require: str = "valid", keep: tuple[str, ...] = ("payload_id",), every_payload: bool = False) -> DataFrame:
    """``payload_bars`` for payloads already passed through ``parse_payloads``.

    With ``every_payload``, one that gives no bar is kept as one row without a date.
    """
    # Filtering on the generated column keeps the optimizer from pushing the
    # verdict below the parse, which would re-run from_json for every use.
    chosen = F.explode_outer(F.when(F.col(require), F.col("days"))).alias("d")
    exploded = parsed.select(*keep, "asset", "market", chosen)
    if not every_payload:
        exploded = exploded.filter(F.col("d").isNotNull())
    return exploded.select(*keep, *_bar_fields(F.col("d")), "asset", "market")


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload as bars, with rejected payloads kept as one flagged row each.

    Accepted payloads give one row per day (``rejected`` false); an accepted
    payload with an empty series gives no row.  A rejected payload gives one
    row holding only its ``payload_id`` and ``rejected`` true.  One pass over
    the input: ``explode_outer`` on a null array yields the flagged row.
    """
    parsed = parse_payloads(payloads)
    exploded = parsed.select(
        "payload_id",
        "asset",
        "market",
        F.col("accepted"),
        F.explode_outer(F.when(F.col("accepted"), F.col("days"))).alias("d"),
    ).filter(~F.col("accepted") | F.col("d").isNotNull())
    rejected = ~F.col("accepted")
    return exploded.select(
        "payload_id",
        *_bar_fields(F.col("d")),
        F.when(~rejected, F.col("asset")).alias("asset"),
        F.when(~rejected, F.col("market")).alias("market"),
        rejected.alias("rejected"),
    )


def require_flattenable(payloads: DataFrame) -> None:
    """Fail when any payload would be rejected by the flattener, naming one of them."""
    bad = parse_payloads(payloads).filter(~F.col("accepted")).select("payload_id", "outcome").limit(1).collect()
    if bad:
        raise ValueError(f"payload {bad[0]['payload_id']} cannot be flattened: {bad[0]['outcome']}")
