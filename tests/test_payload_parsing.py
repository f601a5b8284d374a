"""Payload parsing edge cases on bodies made up for the test."""

from decimal import Decimal

from candlewick.sources.payloads import flatten_payloads, parse_payloads

META = '"Meta Data": {"2. Digital Currency Code": "AAA", "4. Market Code": "USD"}'


def day(date, close):
    return (f'"{date}": {{"1. open": "1.00000000", "2. high": "2.00000000", "3. low": "0.50000000", '
            f'"4. close": "{close}", "5. volume": "3.00000000"}}')


def _bodies(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")


def test_repeated_date_keeps_the_later_copy_and_only_it_is_checked(spark):
    later_good = "{" + META + ', "Time Series (Digital Currency Daily)": {' + day("2024-01-01", "abc") + ", " + day("2024-01-01", "5.00000000") + "}}"
    later_bad = "{" + META + ', "Time Series (Digital Currency Daily)": {' + day("2024-01-01", "5.00000000") + ", " + day("2024-01-01", "abc") + "}}"
    rows = {r["payload_id"]: r for r in flatten_payloads(_bodies(spark, [later_good, later_bad])).collect()}
    assert rows[0]["rejected"] is False and rows[0]["close"] == Decimal("5")
    assert rows[1]["rejected"] is True


def test_outcomes_of_dirty_bodies(spark):
    series = ', "Time Series (Digital Currency Daily)": {' + day("2024-01-01", "5.00000000") + "}"
    bodies = [
        None,
        '{"Meta Data": {"2. Digital Currency Code": "AAA"',
        '{"Note": "Thank you for using our API"}',
        '{"Information": "rate limit"}',
        '{"Error Message": "Invalid API call"}',
        '{"Meta Data": {"2. Digital Currency Code": "AAA"}' + series + "}",
        "{" + META + ', "Time Series (Digital Currency Daily)": {' + day("2024-01-01", "") + "}}",
        '{"Meta Data": {"2. Digital Currency Code": "ABCDEFGHIJK", "4. Market Code": "USD"}' + series + "}",
        "{" + META + ', "Time Series (Digital Currency Daily)": {}}',
        "{" + META + series + "}",
        "[1, 2]",
        "{" + META + ', "Time Series (Digital Currency Daily)": {' + day("2024-02-30", "1.0") + "}}",
        "{" + META + ', "Time Series (Digital Currency Daily)": {' + day("2024-01-01", "-0.5") + "}}",
    ]
    got = [r["outcome"] for r in parse_payloads(_bodies(spark, bodies)).orderBy("payload_id").collect()]
    assert got == ["null_body", "not_json", "note", "information", "error_message", "bad_structure", "bad_value",
                   "long_code", "empty_series", "ok", "not_json", "bad_value", "ok"]
    valid = [r["valid"] for r in parse_payloads(_bodies(spark, bodies)).orderBy("payload_id").collect()]
    assert valid[7] is False and valid[8] is True and valid[12] is True
