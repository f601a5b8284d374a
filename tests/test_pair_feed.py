"""Fetching payloads: failures are stored and reported."""

import pytest

from candlewick.sources.pair_feed import fetch_payloads, store_responses


def test_failed_fetches_are_stored_and_raise(spark, tmp_path):
    def fetch(asset, market):
        # Made-up answers: one pair times out, one is refused, the others succeed.
        if asset == "AAA":
            raise TimeoutError("no answer")
        return (503 if asset == "BBB" else 200), "{}"

    pairs = spark.createDataFrame([(a, "USD") for a in ("AAA", "BBB", "CCC", "DDD")], "asset string, market string")
    path = str(tmp_path / "responses")
    with pytest.raises(RuntimeError, match="2 of 4 fetches failed"):
        store_responses(fetch_payloads(pairs, fetch), path)
    assert spark.read.parquet(path).count() == 4
    assert store_responses(fetch_payloads(pairs, fetch), path, most_failed=0.5).count() == 4
    assert store_responses(fetch_payloads(pairs.where("asset > 'BBB'"), fetch), path).count() == 2
