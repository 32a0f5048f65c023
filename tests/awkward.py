"""Generators for small random tables with frequent edge cases, ties and duplicates.

All data is synthetic, and the corrupt files and malformed strings are intentional.
"""

import gzip
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from spendmill.settings import SCHEDULE
from tests.support import HEADER, NOW, ROOT, hours_ago, make_file_entry, record, report

_IDS = [f"c{i}" for i in range(40)]
_NAMES = ["lab", "Lab", "a / b", "", None, 'say "hi"', "研究", "\U0001f600", "\uffff"]
_AMOUNTS = [
    "0",
    "1.5",
    "-1.5",
    "1e-12",
    "0.005",
    "42.123456789012",
    "999999999999.9",
    None,
]
_EDGE_CASE_PERIODS = [
    *(None, "", "pending", "2025-02-30"),
    *("2025-6-1", " 2025-06-01", "0000-01-01", "2024-02-29"),
]
_BILLING_TIMES = ["2025-03-09T02:30:00.123Z", "2025-06-01T24:00:00.000Z"]
_CATEGORIES = ["Usage"] * 6 + ["Purchase", "Tax", "Credit", "usage", None]
_LOAD_DATES = [None, NOW, hours_ago(5), hours_ago(-1.5)]
_LONG_TAGS = [
    json.dumps({"note": "é" * 4000, "cost_center": x}, ensure_ascii=False) for x in "ab"
]
_TAGS = [
    *(
        None,
        "",
        "{}",
        "[]",
        "null",
        "env=prod",
        '{"a":"b"} x',
        "{'a':'b'}",
        '{"cost_center":"cc',
    ),
    *(
        '{"cost_center":"cc-1","env":""}',
        '{"cost_center":"cc-2"}',
        '{"cost_center":""}',
    ),
    *('{"cost_center":7,"n":"7"}', '{"cost_center":"cc-1","cost_center":null}'),
    *(
        '{"k":"1","k":"2","deep":{"cost_center":"cc-9"}}',
        r' {"\u00e9 ":"a\"b\n"} ',
        *_LONG_TAGS,
    ),
]
# Timestamps around the start of daylight saving time in the session time zone.
_TIMES = [
    datetime(2025, 3, 9, hour, 30, 0, micros)
    for hour in range(1, 5)
    for micros in (0, 250)
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    files = _random_report_files(rng)
    filenames = [file["object_name"] for file in files] + ["gone.csv.gz"]
    return {
        "cost_rows": _random_cost_rows(rng),
        "report_files": files,
        "loaded_files": [
            {"filename": name, "load_date": rng.choice(_LOAD_DATES)}
            for name in rng.sample(filenames, len(filenames) // 3)
        ],
        "load_failures": [
            {
                "filename": rng.choice([None, *filenames]),
                "error_message": rng.choice(_NAMES),
                "error_time": rng.choice([None, *_TIMES]),
            }
            for _ in range(120)
        ],
        "compartments": compartments(rng),
        "compartment_listings": listings(rng),
        "refresh_runs": [
            {
                "run_id": run_id,
                "run_start_ts": rng.choice(_TIMES),
                "run_end_ts": rng.choice([None, NOW, *_TIMES]),
                "status": rng.choice(["SUCCESS", "FAILED", "RUNNING"]),
            }
            for run_id in rng.sample(range(1, 100), 15)
        ],
        "job_runs": [
            {
                "log_id": log_id,
                "log_date": rng.choice(
                    [None, hours_ago(24 * rng.randrange(5)), *_TIMES[:3]]
                ),
                "job_name": rng.choice([*SCHEDULE, "REFRESH_DAILY_COST", None]),
                "status": rng.choice(["SUCCEEDED", "FAILED", "STOPPED", None]),
                "start_ts": rng.choice([None, *_TIMES]),
                "run_seconds": rng.choice([None, 0, 7, 300]),
            }
            for log_id in rng.sample(range(1000), 150)
        ],
        "scheduled_jobs": [
            {"job_name": name, "enabled": rng.choice([True, True, False, None])}
            for name in [*SCHEDULE, "other"]
        ],
        "traced_files": [
            {
                "filename": name,
                "load_date": rng.choice(_LOAD_DATES),
                "rows_loaded": rng.choice([None, 0, 1, 2]),
            }
            for name in rng.sample(filenames, 2 * len(filenames) // 3)
        ],
        "traced_cost_rows": [
            _random_charge(rng) | {"object_name": rng.choice([None, *filenames])}
            for _ in range(250)
        ],
    }


def compartments(rng: Random) -> list[dict]:
    compartment_ids = [ROOT, *rng.sample(_IDS, 34)]
    return [
        {
            **_random_compartment(rng, compartment_id),
            "tenancy_id": ROOT,
            "lifecycle_state": rng.choice(["ACTIVE", "ACTIVE", "DELETED", None]),
            "last_refresh_ts": hours_ago(rng.choice([700, 9, 2, 1.5, 0, -1])),
        }
        for compartment_id in compartment_ids
    ]


def listings(rng: Random) -> list[dict]:
    items = [
        {
            **_random_compartment(rng, rng.choice([ROOT, *_IDS])),
            "lifecycle_state": rng.choice(["ACTIVE"] * 6 + ["DELETING", None]),
            "is_accessible": rng.choice([1] * 6 + [0, None]),
            "listed_at": hours_ago(hours),
            "page": page,
            "pos": pos,
        }
        for hours in range(5)
        for page in (1, 3, 10)
        for pos in range(1, 16)
    ]
    items += rng.sample(items, 20)
    rng.shuffle(items)
    return items


def _random_compartment(rng: Random, compartment_id: str) -> dict:
    """Generate a compartment with a random parent.

    The parent is usually one of the immediately preceding ids, which produces a deep hierarchy.
    Occasionally it is arbitrary, nonexistent or null.
    """
    preceding_ids = [ROOT, ROOT, *_IDS][: ([ROOT, *_IDS].index(compartment_id)) + 1]
    edge_case_parents = [
        None,
        "absent",
        compartment_id,
        ROOT,
        ROOT,
        *rng.sample(_IDS, 3),
    ]
    return {
        "compartment_id": compartment_id,
        "parent_id": rng.choice(
            preceding_ids[-4:] if rng.random() < 0.85 else edge_case_parents
        ),
        "name": rng.choice(_NAMES),
        "description": rng.choice(_NAMES),
    }


def _random_charge(rng: Random) -> dict:
    def random_period() -> str | None:
        day = date(2025, 7, 1) - timedelta(days=rng.randrange(45))
        valid_period = f"{day}T{rng.randrange(2):02}:00Z"
        return valid_period if rng.random() < 0.9 else rng.choice(_EDGE_CASE_PERIODS)

    def random_reference_number() -> str | None:
        return rng.choice([None, f"n{rng.randrange(400)}", f"n{rng.randrange(400)}"])

    amount_columns = [
        "effectivecost",
        "billedcost",
        "listcost",
        "listunitprice",
        "usagequantity",
    ]
    categorical_columns = [
        "billingaccountid",
        "subaccountid",
        "region",
        "servicecategory",
        "servicename",
    ]
    overages = [
        None,
        "n/a",
        " 1.5 ",
        "1e2",
        "-.5",
        "5.",
        "1e16",
        "0.0000000000005",
        "1,5",
        "\t1",
    ]
    return {
        **{
            name: (text := rng.choice(_AMOUNTS)) and Decimal(text)
            for name in amount_columns
        },
        **{name: rng.choice(["x", "x", "X", None]) for name in categorical_columns},
        "chargeperiodstart": random_period(),
        "chargeperiodend": rng.choice([None, "2025-07-01", random_period()]),
        "billingperiodstart": rng.choice(
            [None, datetime(2025, 6, 1), datetime(2025, 6, 15, 9)]
        ),
        "billingperiodend": rng.choice([None, _TIMES[2]]),
        "billingcurrency": rng.choice(["USD", "USD", "USD", "usd", None]),
        "chargecategory": rng.choice(_CATEGORIES),
        "chargesubcategory": rng.choice([None, "Used Commitment", "Unused Commitment"]),
        "commitmentdiscountid": rng.choice([None, "k1", "k2"]),
        "resourceid": rng.choice([None, "", "r1", "r1", "r5", f"r{rng.randrange(60)}"]),
        "resourcename": rng.choice(_NAMES),
        "compartmentid": rng.choice([None, "", "C1", ROOT, "c1", *rng.sample(_IDS, 6)]),
        "compartmentname": rng.choice(_NAMES),
        "skuid": rng.choice([None, "s1", "s2"]),
        "tags": rng.choice(_TAGS),
        "referencenumber": random_reference_number(),
        "backreferencenumber": (
            random_reference_number() if rng.random() < 0.7 else None
        ),
        "overageflag": rng.choice(["Y", "y", "N", None]),
        "costoverage": rng.choice(overages),
        "billedquantityoverage": rng.choice(overages),
    }


def _random_cost_rows(rng: Random) -> list[dict]:
    rows = [_random_charge(rng) for _ in range(1200)]
    rows += rng.sample(rows, 100)
    rows += [row | {"tags": tags} for row in rows[:10] for tags in _LONG_TAGS]
    rows += [
        row | {"billingperiodend": time} for row in rows[10:20] for time in _TIMES[2:4]
    ]
    return [*rows, {}, {}]


def _random_report_files(rng: Random) -> list[dict]:
    def random_line() -> str:
        values = {
            name: value
            for name, value in _random_charge(rng).items()
            if value is not None
        }
        edge_cases = {
            "effectivecost": rng.choice([" 2 ", "NaN", "1E-3", "1e16", "+.5", " "]),
            "billingperiodstart": rng.choice(_BILLING_TIMES),
            "chargedescription": rng.choice(
                ["two\nlines", "a\\", "x" * 4000, " " + "x" * 4001]
            ),
        }
        full_record = record(**values | dict(rng.sample(sorted(edge_cases.items()), 1)))
        return rng.choice([full_record] * 8 + ["", "short,3", full_record + ",extra"])

    def random_content() -> bytes | None:
        lines = [random_line() for _ in range(rng.randrange(12))]
        valid_file = report(*lines, end=rng.choice(["\n", "\r\n"]))
        edge_cases = [
            *(
                None,
                b"",
                b"plain text",
                valid_file[:-9],
                valid_file[:-8] + bytes(8),
                gzip.compress(b""),
            ),
            *(
                report(),
                report(random_line(), 'open,"quote'),
                valid_file + gzip.compress(random_line().encode()),
            ),
            report(
                random_line(),
                header=rng.choice(["a,b", "\ufeff" + HEADER.upper(), HEADER + ",z"]),
            ),
        ]
        return valid_file if rng.random() < 0.6 else rng.choice(edge_cases)

    suffixes = [".csv.gz"] * 8 + [" (1)+%20.csv.gz", ".CSV.GZ", ".csv.gz.tmp"]
    ages_in_hours = [0, 3, 3, 24, 24.001, 500, 90 * 24, 90 * 24 + 0.001]
    filenames = (f"2025/{n % 3}/f{n}{rng.choice(suffixes)}" for n in range(120))
    return [
        make_file_entry(name, random_content(), hours_ago(rng.choice(ages_in_hours)))
        for name in filenames
    ]
