"""Tests for column expressions. The malformed inputs are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmill.functions.amounts import difference, parse_amount, safe_divide
from spendmill.functions.fingerprints import charge_fingerprint
from spendmill.functions.tags import parse_tags
from spendmill.functions.times import (
    charge_day,
    hour_start,
    moment,
    parse_billing_time,
    seconds_between,
)
from spendmill.tables import COST_ROWS, TOTAL
from tests import brute_force
from tests.support import make_df


def evaluate(spark, expression: Column, texts: list[str]) -> dict:
    result_df = (
        spark.range(1)
        .select(F.explode(F.lit(texts)).alias("text"))
        .select("text", expression)
    )
    return dict(result_df.collect())


def test_parse_amount_matches_reference(spark):
    texts = [
        *("0", "-0", "+1.5", ".5", "5.", "007", "1e2", "1E-3", "1e+0000002", "-.5e1"),
        *("0.0000000000005", "-0.0000000000005", "0.0000000000004999", "0." + "3" * 60),
        *(
            "9999999999999999.9999999999994",
            "9999999999999999.9999999999995",
            "1e16",
            "-1e16",
        ),
        *(
            "0" * 50 + "1",
            "1" + "0" * 50 + "e-50",
            "0e50",
            "0.0e99999",
            "1e-13",
            "1e-9999",
        ),
        *("1e-999999999", "1e999999999", "1e400"),
        *(
            "",
            ".",
            "+",
            "e5",
            "1e",
            "1,5",
            "1_0",
            " 1",
            "1\n",
            "0x1",
            "1d",
            "NaN",
            "Infinity",
            "٣",
        ),
    ]
    expected = {text: brute_force.number(text) for text in texts}
    assert evaluate(spark, parse_amount(F.col("text")), texts) == expected


def test_parse_billing_time_matches_reference(spark):
    days = [
        "2024-02-29",
        "2025-02-29",
        "2025-03-09",
        "1582-10-10",
        "0001-01-02",
        "0000-01-01",
    ]
    times = [
        "T02:30:00.123Z",
        "T24:00:00.000Z",
        "T23:59:60.000Z",
        "T00:00Z",
        " 00:00:00.000Z",
    ]
    texts = [
        day + time for day in days for time in [*times, times[0] + "\n", times[0][:-1]]
    ]
    expected = {text: brute_force.billing_time(text) for text in texts}
    assert evaluate(spark, parse_billing_time(F.col("text")), texts) == expected


def test_charge_day_matches_reference(spark):
    texts = [
        *(
            "2025-06-01",
            "2025-06-01T23:00-11:00",
            "2025-06-0199",
            "0001-01-01",
            "9999-12-31",
        ),
        *(
            "",
            "2025-06",
            "2025-6-1",
            "2025-06-1T",
            " 2025-06-01",
            "2025-06-31",
            "0000-01-01",
        ),
        *("+025-06-01", "2025/06/01", "２０２５-06-01"),
    ]
    expected = {text: brute_force.day(text) for text in texts}
    assert evaluate(spark, charge_day("text"), texts) == expected


def test_tags_are_parsed_as_strict_json(spark):
    def parse_string_members(text: str) -> dict | None:
        try:
            members = json.loads(text, parse_constant=int).items()
        except (ValueError, AttributeError):
            return None
        return {key: value for key, value in members if isinstance(value, str)}

    texts = [
        *(
            "{}",
            ' {"a" : "b"}\n',
            '{"":""}',
            r'{"é\"":"\\\n\ud83d\ude00"}',
            '{"A":"1","a":"2"}',
        ),
        *('{"a":1,"b":true,"c":null,"d":["s"],"e":{"f":"s"},"g":"1"}', '{"end":"0"}'),
        *(
            '{"a":"1","a":"2"}',
            '{"a":"1","a":2}',
            '{"a":1,"a":"2"}',
            r'{"a":"1","\u0061":"2"}',
        ),
        *(
            "",
            " ",
            "null",
            "[]",
            '"a"',
            '[{"a":"b"}]',
            "{'a':'b'}",
            '{a:"b"}',
            '{"a":NaN}',
        ),
        *(
            '{"a":"b"',
            '{"a":"b',
            '{"a":"b",}',
            '{"a":"b"} x',
            '{"a":"b"},{}',
            '{"a":"b"}]',
        ),
        *('{},{"end":0}', '{},{"end":0}]', '{"a":"x\ny"}', r'{"a":"\x"}', '{"a":01}'),
        json.dumps({"long": '"\\' * 8000}),
    ]
    expected = {text: parse_string_members(text) for text in texts}
    assert evaluate(spark, parse_tags("text"), texts) == expected


def test_difference_preserves_decimal_scale(spark):
    large, small = (F.lit(Decimal(text)).cast(TOTAL) for text in ("1e20", "1e-12"))
    actual = (
        spark.range(1)
        .select(difference(large, small), safe_divide(large, F.lit(0)))
        .first()
    )
    assert tuple(actual) == (Decimal("9" * 20 + "." + "9" * 12), None)


def test_time_functions_ignore_session_time_zone(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    after_dst_gap = datetime(2025, 3, 9, 4, 30, 0, 250)
    actual_df = spark.range(1).select(
        hour_start(moment(in_dst_gap)),
        seconds_between(moment(in_dst_gap), moment(after_dst_gap)),
    )
    assert tuple(actual_df.first()) == (datetime(2025, 3, 9, 2), Decimal("7200.00025"))


def test_distinct_charges_have_distinct_fingerprints(spark):
    charges = [
        {},
        {"provider": ""},
        {"publisher": ""},
        {"provider": "ab"},
        {"publisher": "ab"},
        {"provider": "a", "publisher": "b"},
        {"provider": "a", "publisher": "\ufffd"},
        {"provider": "a"},
        {"listcost": Decimal("1e-12")},
        {"listcost": Decimal(0)},
        {"billingperiodend": datetime(2025, 1, 1)},
        {"billingperiodend": datetime(2025, 1, 1, microsecond=1)},
    ]
    counts = (
        make_df(spark, COST_ROWS, charges * 2)
        .groupBy(charge_fingerprint())
        .count()
        .collect()
    )
    assert [count for _, count in counts] == [2] * len(charges)
