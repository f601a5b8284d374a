"""A plain-Python reading of the payload rules, the brute-force check for payload jobs."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

SERIES = "Time Series (Digital Currency Daily)"
KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _is_dec(v) -> bool:
    return isinstance(v, str) and DEC.fullmatch(v) is not None


def _iso(k: str):
    if not ISO.fullmatch(k):
        return None
    try:
        return dt.date.fromisoformat(k)
    except ValueError:
        return None


def read(body):
    """(outcome, accepted, valid, asset, market, days) for one body; days maps date -> measures."""
    if body is None:
        return "null_body", False, False, None, None, {}
    try:
        obj = json.loads(body)
    except ValueError:
        return "not_json", False, False, None, None, {}
    if not isinstance(obj, dict):
        return "not_json", False, False, None, None, {}
    meta, series = obj.get("Meta Data"), obj.get(SERIES)
    asset = meta.get("2. Digital Currency Code") if isinstance(meta, dict) else None
    market = meta.get("4. Market Code") if isinstance(meta, dict) else None
    structure = asset is not None and market is not None and isinstance(series, dict)
    values = structure and all(
        _iso(k) is not None and isinstance(v, dict) and all(_is_dec(v.get(m)) for m in KEYS) for k, v in series.items()
    )
    accepted = bool(structure and values)
    valid = accepted and len(asset) <= 10
    if "Note" in obj:
        outcome = "note"
    elif "Information" in obj:
        outcome = "information"
    elif "Error Message" in obj:
        outcome = "error_message"
    elif not structure:
        outcome = "bad_structure"
    elif not values:
        outcome = "bad_value"
    elif len(asset) > 10 or len(market) > 10:
        outcome = "long_code"
    elif not series:
        outcome = "empty_series"
    else:
        outcome = "ok"
    days = {}
    if accepted:
        for k, v in series.items():
            days[_iso(k)] = tuple(Decimal(v[m]) for m in KEYS)
    return outcome, accepted, valid, asset, market, days


def bars(payload_rows, require: str = "valid"):
    """[(payload_id, received_at, date, open, high, low, close, volume, asset, market)] of passing payloads."""
    out = []
    for pid, received_at, body in payload_rows:
        outcome, accepted, valid, asset, market, days = read(body)
        if (valid if require == "valid" else accepted):
            for d, m in days.items():
                out.append((pid, received_at, d, *m, asset, market))
    return out
