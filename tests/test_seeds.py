"""Seed CSV files read with line numbers and typed, including dirty lines."""

import os
import tempfile
from decimal import Decimal

from candlewick.sources.seeds import read_seed_lines, type_seed_lines
from tests.builders import d


def test_read_and_type_seed_files(spark):
    root = tempfile.mkdtemp(prefix="seed-test-")
    os.makedirs(os.path.join(root, "seeds", "btc"))
    lines = [
        "timestamp,open,high,low,close,volume",
        "2024-01-02,2.00000000,3.00000000,1.00000000,2.50000000,10.00000000\r",
        "2024-01-01,1.00000000,,n/a,1.50000000,5.00000000\r",
        "timestamp,open,high,low,close,volume",
        "2024-01-01,1.00000000,,n/a,1.50000000,5.00000000\r",
    ]
    with open(os.path.join(root, "seeds", "btc", "currency_daily_btc_eur.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    typed = {r["line_no"]: r for r in type_seed_lines(read_seed_lines(spark, root)).collect()}
    assert sorted(typed) == [2, 3, 4, 5]
    first = typed[2]
    assert (first["seed_file"], first["asset"], first["market"]) == ("seeds/btc/currency_daily_btc_eur.csv", "BTC", "EUR")
    assert first["date"] == d("2024-01-02") and first["volume"] == Decimal("10")
    assert typed[3]["high"] is None and typed[3]["low"] is None and typed[3]["close"] == Decimal("1.5")
    assert typed[4]["date"] is None and typed[4]["open"] is None
    assert typed[5]["date"] == d("2024-01-01")


def test_a_file_without_the_header_is_refused(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="seed-test-")
    os.makedirs(os.path.join(root, "seeds", "eth"))
    with open(os.path.join(root, "seeds", "eth", "currency_daily_eth_usd.csv"), "w") as fh:
        fh.write("2024-01-01,1,1,1,1,1\n")
    with pytest.raises(ValueError):
        read_seed_lines(spark, root)
