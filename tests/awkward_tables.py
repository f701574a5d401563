"""Small tables covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed CSV, JSON and log lines. Values are sampled
from short lists, so ties, duplicates and skewed keys are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from feedgate.sources.tables import CONTACT_FIELDS
from tests.tables import write_tables

LARGE_ID = 2**40
TEXTS = [
    None,
    "",
    " ",
    " pad ",
    "NULL",
    "x,y",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "\t",
    "＠",
    "𝒜é",
]
FORBIDDEN = ["ops@firm", "line\n@", "Zone #9", "Elm & Oak"]
NAMES = ["Ann", "ann", "Anna", "Nan", "Añn", "Añn", "Hannah", "𝒜nn", "", " ", None]
AMOUNTS = [
    "1",
    " -2.005 ",
    "+3.994",
    "9999999999.994",
    "9999999999.995",
    "0" * 45 + "7",
    "1e3",
    "$5",
    "5.",
    ".5",
    "1\n",
    "١",
]
DATES = [
    "2021-11-08",
    " 2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2021-1-8",
    "2021-11-08\n",
]
FLAGS = ["t", "YES", " No ", "0", "1", "maybe", "true\t"]
# Daylight saving time in New York makes the second value nonexistent and the third ambiguous.
EDIT_TIMES = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(1970, 1, 1),
    datetime(2099, 12, 31),
]
DAYS = [
    datetime(2024, 2, 10),
    datetime(2024, 2, 24),
    datetime(2024, 2, 26),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables. With an odd ``seed``, contacts with a name also contain forbidden characters."""
    rng = Random(seed)
    contact_rows = _make_contact_rows(rng)
    return write_tables(
        output_dir,
        contacts=_make_contacts(rng, violating=seed % 2 == 1),
        contact_rows=contact_rows,
        deliveries=_make_deliveries(rng, contact_rows),
        feed_specs=_make_feed_specs(rng),
        check_rules=_make_check_rules(rng),
        csv_lines=_make_csv_lines(rng),
        json_lines=_number_lines(
            "file_id",
            [rng.choices(_JSON_LINES, k=12) for _ in range(8)] + [_JSON_LINES],
        ),
        audit_lines=_number_lines(
            "log_id", [rng.choices(_LOG_LINES, k=size) for size in (1, 5, 9, 20, 150)]
        ),
        audit_records=_make_audit_records(rng),
        company_records=_make_company_records(rng),
        pair_reviews=_make_pair_reviews(rng),
        documents=[
            {"doc_id": n, "text": text, "lang": text, "n_chars": n or None}
            for n, text in enumerate(TEXTS)
        ],
        lineitem=_make_lineitem(rng),
    )


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(minutes=30.01)]
    )


def _fields(rng: Random, forbidden_rate: float) -> dict:
    fields = {
        name: rng.choice(TEXTS) if rng.random() < 0.3 else name
        for name in CONTACT_FIELDS
    }
    fields.update(first_name=rng.choice(NAMES), last_name=rng.choice(NAMES))
    if rng.random() < forbidden_rate:
        fields[rng.choice(["company_name", "city", "address"])] = rng.choice(FORBIDDEN)
    return fields


def _make_contacts(rng: Random, violating: bool) -> list[dict]:
    contacts = []
    for index in range(240):
        fields = _fields(rng, 0.3 if violating else 0)
        if fields["first_name"] is None:
            fields["city"] = rng.choice(FORBIDDEN)
        # The first 60 contacts form one long chain, linked alternately by phone and email.
        link_id = index if index < 60 else rng.randrange(100, 700)
        email = rng.choice(
            [f"p{link_id // 2}@x.example", f" P{link_id // 2}@X.example "]
        )
        fields["email"] = (
            email
            if index < 60
            else rng.choice([email, None, "n/a", "nobody@x.example"])
        )
        chained_phone = f"({(link_id + 1) // 2:03d}) 555-0100"
        fields["phone"] = (
            chained_phone if index < 60 else rng.choice([f"{link_id:010d}", "12", None])
        )
        contacts.append(fields)
    rng.shuffle(contacts)
    return [
        {"contact_id": LARGE_ID + 2 * index, **fields}
        for index, fields in enumerate(contacts)
    ]


def _make_contact_rows(rng: Random) -> list[dict]:
    rows = []
    for delivery in range(60):
        feed_id = rng.choice([1, 1, 1, 2, 3, 4, 5, LARGE_ID])
        null_column = rng.choice([None] * 8 + ["first_name", "last_name"])
        for line_no in range(
            2, 2 + (150 if delivery == 7 else rng.choice([1, 2, 4, 8]))
        ):
            row = {
                "delivery_id": LARGE_ID + delivery,
                "line_no": line_no,
                "feed_id": 6 if delivery == 9 and line_no == 2 else feed_id,
                "received_at": _random_timestamp(rng),
                "contact_id": rng.choice(
                    [None, LARGE_ID, LARGE_ID, LARGE_ID + rng.randrange(12)]
                ),
                "credit_limit": rng.choice(AMOUNTS + TEXTS[:3]),
                "signup_date": rng.choice(DATES + TEXTS[:3]),
                "opt_in": rng.choice(FLAGS + TEXTS[:3]),
                "changed_at": rng.choice(
                    [*EDIT_TIMES, datetime(2023, 1, 1) + timedelta(rng.randrange(99))]
                ),
                **_fields(rng, 0 if delivery == 7 else 0.15),
            }
            rows.append({**row, null_column: None} if null_column else row)
    for redelivery, delivery in enumerate([3, 3, 5, 7], start=100):
        resent_rows = [row for row in rows if row["delivery_id"] == LARGE_ID + delivery]
        rows += [
            {
                **row,
                "delivery_id": LARGE_ID + redelivery,
                "line_no": 500 - row["line_no"],
            }
            for row in resent_rows
        ]
    rows += [
        {**rows[0], "delivery_id": LARGE_ID + 110, "line_no": line_no}
        for line_no in (2, 3)
    ]
    rows += [
        {**rows[0], "delivery_id": LARGE_ID + 111 + n, "city": city, "state": state}
        for n, (city, state) in _COLUMN_SHIFT_CASES
    ]
    rows += rng.choices(rows, k=40) + [rows[20]] * 100
    rng.shuffle(rows)
    return rows


_COLUMN_SHIFT_CASES = list(
    enumerate([("ab", ""), ("a", "b"), ("ab", None), (None, "ab")])
)


def _make_deliveries(rng: Random, contact_rows: list[dict]) -> list[dict]:
    feed_by_delivery = {row["delivery_id"]: row["feed_id"] for row in contact_rows}
    return [
        {
            "delivery_id": delivery_id,
            "feed_id": (
                feed_by_delivery.get(delivery_id, 1) if rng.random() < 0.9 else 2
            ),
            "file_name": rng.choice(["contacts.csv", "a;b.csv"]),
            "landed_at": _random_timestamp(rng),
            "declared_rows": rng.choice([None, 0, 1, 2, 4, 8]),
        }
        for delivery_id in range(LARGE_ID + 2, LARGE_ID + 70)
    ]


def _make_endpoint(path: object, bucket: object = "b", **overrides) -> dict:
    return {
        "connector": "S3",
        "details": {"filetype": "CSV", "bucket": bucket, "path": path},
        **overrides,
    }


def _make_feed_specs(rng: Random) -> list[dict]:
    chain = [(f"chain/{n}/", f"chain/{n + 1}/") for n in range(40)]
    dag = [(f"rung{n}/", f"rung{n + step}/") for n in range(4) for step in (1, 2)]
    cycles = [
        ("l1/", "l2/"),
        ("l2/", "l3/"),
        ("l3/", "l1/"),
        ("l3/", "after/"),
        ("after/", "end/"),
        ("self/", "self/"),
    ]
    paths = [
        "hub/",
        "hub/",
        "hub/a",
        "hub/a/b/",
        "hub",
        "Hub/",
        "hub/𝒜",
        "é/",
        "chain/20/",
        "",
        "None",
        None,
        5,
    ]
    random_edges = [
        (rng.choice([*paths, "in/", "in/"]), rng.choice(paths[:8] + paths[9:]))
        for _ in range(30)
    ]
    specs = [
        {"source": _make_endpoint(a), "destination": _make_endpoint(b)}
        for a, b in chain + dag + cycles + random_edges
    ]
    source = _make_endpoint("in/")
    target = _make_endpoint("out/")
    destinations = [
        [target],
        [target, None],
        [],
        [[target]],
        None,
        "out/",
        _make_endpoint("out/", "other"),
        *[
            _make_endpoint("out/", mode=mode)
            for mode in ("overwrite", "Overwrite", "append", None, 1, [])
        ],
        *[
            _make_endpoint("out/", connector=connector)
            for connector in ("ftp", " s3", None, 3)
        ],
        *[
            _make_endpoint("out/", details=details)
            for details in (None, [], {"filetype": "xml"}, {"filetype": "orc"})
        ],
    ]
    specs += [
        {"source": source, "destination": destination} for destination in destinations
    ]
    specs += [
        {"destination": target},
        {"source": [source], "destination": target},
        {"Source": source},
        {},
        [specs[0]],
    ]
    texts = [json.dumps(spec) for spec in specs]
    texts += [
        None,
        "",
        "null",
        texts[0][:-1],
        texts[0] + " x",
        texts[0] + texts[0],
        texts[0].replace('"', "'"),
    ]
    rng.shuffle(texts)
    return [
        {
            "feed_id": feed_id,
            "rule_set": rng.choice(
                ["a", "b", "c", "a", "b", "c", "ignored", "A", None]
            ),
            "schedule": rng.choice([None, "", "cron(0 0 * * ? *)"]),
            "spec": text,
        }
        for feed_id, text in enumerate(texts, start=1)
    ]


def _make_check_rules(rng: Random) -> list[dict]:
    rules = [
        (
            rng.choice("abc"),
            rng.choice(["not_empty", "forbid"]),
            rng.choice(["first_name", "last_name", "city", "company_name", "address"]),
            rng.choice(["@", "[#&]", "^Elm| at ", "(", None]),
            rng.choice(["stop", "skip", "STOP"]),
        )
        for _ in range(16)
    ]
    rules += [
        ("ignored", "unique", "city", "@", "stop"),
        ("ignored", "not_empty", "opt_in", None, "stop"),
    ]
    rules += [
        ("ignored", "not_empty", "City", None, "stop"),
        ("everything", "forbid", "state", "", "skip"),
    ]
    columns = ("rule_set", "kind", "column_name", "pattern", "policy")
    return [
        dict(zip(columns, rule), rule_id=LARGE_ID - n) for n, rule in enumerate(rules)
    ]


_HEADERS = [
    "first_name,last_name,company_name,address,city",
    '﻿"CITY",Address,company_name,last_name,first_name',
    "first_name,last_name,company_name,address,city,city",
    "first_name,last_name,company_name,address,,zip, city,x,x",
    'first_name,last"name',
    "first_name;last_name",
    "",
]
_CSV_COLUMNS = [
    [
        "Ada",
        '"Stone, Ltd"',
        '"say ""hi"""',
        '""',
        '""""',
        " ",
        "",
        "Ada",
        "Ada",
        "𝒜",
        '"a"",""b"',
    ],
    ["007", "-1", '"+2"', ""],
    ["1", "-0.5", "01.5", "9" * 19, ""],
    ["true", "FALSE", ""],
    ["2024-02-29", "0001-01-01", ""],
    ["2024-02-29", "2023-02-29", "1e3", "1.", "ops@firm"],
]


def _make_csv_lines(rng: Random) -> list[dict]:
    files = []
    for index in range(24):
        header = (
            _HEADERS[index % len(_HEADERS)] if index < 14 else rng.choice(_HEADERS[:2])
        )
        columns = rng.choices(_CSV_COLUMNS, k=header.count(",") + 1)
        lines = [
            ",".join(map(rng.choice, columns))
            for _ in range(150 if index == 0 else rng.choice([0, 3, 9]))
        ]
        bad_lines = [
            "",
            header,
            header.lstrip("﻿"),
            "a,b",
            "," * 12,
            '"open,a,b,c,d',
            'a"b,,,,',
            '"a"b,,,,',
            ' "a",,,,',
        ]
        files.append([header, *lines, *rng.sample(bad_lines, 3)] if lines else [header])
    return _number_lines("file_id", files)


_JSON_LINES = [
    '{"ref": "a", "first_name": "\\u00e9 \\"q\\"", "last_name": "", "phones": ["1", null], "score": 7, "opt_in": true}',
    ' {"ref": " b ", "location": {"address": "x\\ny", "city": null, "zip": 832}, "phones": [], "score": -0.5e1} ',
    '{"location": {"zip": "00832"}, "phones": null, "company_name": "{a}", "tags": [{"deep": 1}]}',
    '{"location": null, "consent": {"version": 1, "by": {"who": {"id": null}}}, "consent.version": 2}',
    '{"consent": {"version": "2", "by": {}}, "odd key": {"": false}}',
    "{}",
    "",
    " \t",
    "null",
    "17",
    '"text"',
    "plain text",
    '{"ref": "cut',
    '{"ref": "c"} trailing',
    '{"ref": "d"}{"ref": "e"}',
    '{"ref": "f"},{"ref": "g"}',
    '[{"ref": "h"}, {"ref": "i"}]',
    "{'ref': 'j'}",
]
_LOG_LINES = [
    "TimeStamp, Log_level, Log_Message",
    "TimeStamp, Log_level, Log_Message2024-02-16 22:58:36 IST, INFO, Run started",
    "2024-03-10 08:00:00 UTC INFO  two, spaces ",
    "2024-03-10 02:30:00 IST, ERROR, Run failed: a, b",
    "2024-02-30 10:00:00 IST, INFO, no such day",
    "2024-02-16 24:00:00 IST INFO no such hour",
    "2024-02-16 22:58:60 IST INFO no such second",
    "2024-01-01 00:00:00 IST, INFO, ",
    "2024-01-01 00:00:00 IST, INFO mixed separators",
    "2024-01-01 00:00:00 ist INFO lower case",
    "2024-01-01 00:00:00 IST WARN other level",
    "2024-02-23 1",
    "\tat somewhere(line 7)",
    " ",
    "",
]


def _number_lines(id_column: str, files: list[list[str]]) -> list[dict]:
    """Return one row per line, in reverse order, with non-contiguous line numbers starting above 1."""
    rows = [
        {id_column: LARGE_ID + file_index, "line_no": 3 + 2 * line_index, "line": text}
        for file_index, lines in enumerate(files)
        for line_index, text in enumerate(lines)
    ]
    return rows[::-1]


_MESSAGES = [
    ("INFO", "Run finished"),
    ("INFO", "Run finished"),
    ("INFO", "Run finished"),
    ("INFO", "Run finished "),
    ("INFO", "Rows read: 007"),
    ("INFO", "Rows read: 12"),
    ("INFO", "Rows read: 5\n"),
    ("INFO", "Rows read: " + "1" * 19),
    ("INFO", ""),
    ("error", "Run failed: wrong case"),
    ("ERROR", "Run failed: 'a1' and 'b' in 22 rows, it's\n\tat 'x'"),
    ("ERROR", "Run failed: '' and 'c' in 3 rows, it's"),
]


def _make_audit_records(rng: Random) -> list[dict]:
    records = []
    for run in range(300):
        feed_id = rng.choice([1, rng.randrange(1, 140)])
        start = _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 1, 5]))
        for seq in rng.sample(range(1, 6), rng.randint(1, 4)):
            level, message = rng.choice(_MESSAGES)
            logged_at = start + timedelta(
                seconds=rng.choice([0, 0, 0.25, 1800.6, 3600])
            )
            run_key = {
                "run_id": LARGE_ID + run,
                "seq": seq,
                "feed_id": feed_id + (run == 5 and seq == 2),
            }
            records.append(
                {
                    **run_key,
                    "logged_at": logged_at,
                    "log_level": level,
                    "log_message": message,
                }
            )
    return records + rng.choices(records, k=60)


def _make_company_records(rng: Random) -> list[dict]:
    def make_array(make_element) -> list | None:
        return rng.choice(
            [None, [], [make_element() for _ in range(rng.randint(1, 3))]]
        )

    def make_struct(*names: str) -> dict | None:
        return rng.choice(
            [None, dict.fromkeys(names), {name: rng.choice(TEXTS) for name in names}]
        )

    records = [
        {
            "record_id": rng.choice([-1, 1, LARGE_ID]),
            "company_name": rng.choice(TEXTS),
            "employees": rng.choice([None, 0, -5, 2**31 - 1]),
            "revenue": rng.choice(
                [None, Decimal("0.00"), Decimal("-0.05"), Decimal("999999999999.90")]
            ),
            "rating": rng.choice([None, 0.1 + 0.2, 1e-7, 1e21, 5.0]),
            "active": rng.choice([None, True, False]),
            "founded": rng.choice(
                [None, date(1900, 1, 1), date(1969, 12, 31), date(987, 6, 5)]
            ),
            "updated_at": rng.choice(
                [
                    *EDIT_TIMES,
                    datetime(2024, 2, 19, 15, 51, 8, 550000),
                    datetime(1969, 1, 1, 0, 0, 0, 1),
                ]
            ),
            "tags": make_array(lambda: rng.choice(TEXTS[:4])),
            "office": make_struct("address", "city", "zip"),
            "people": make_array(lambda: make_struct("first_name", "last_name")),
        }
        for _ in range(80)
    ]
    return records + records[:5]


def _make_pair_reviews(rng: Random) -> list[dict]:
    return [
        {
            "pair_id": pair_id,
            "left_id": rng.choice([LARGE_ID, LARGE_ID + rng.randrange(480)]),
            "right_id": LARGE_ID + rng.randrange(480),
            "fold": rng.choice(["train", "train", "test", "other"]),
            "same_person": rng.choice([None, True, False]),
        }
        for pair_id in range(80)
    ]


def _make_lineitem(rng: Random) -> list[dict]:
    return [
        {
            "l_orderkey": rng.choice([1, LARGE_ID]),
            "l_partkey": rng.choice([None, 7]),
            "l_linenumber": rng.choice([None, -1]),
            "l_quantity": rng.choice([None, 1.0, 1e7]),
            "l_extendedprice": rng.choice([0.1 + 0.2, 1e-9, 1.2345678901234567e22]),
            "l_tax": 1e7,
            "l_returnflag": rng.choice(TEXTS),
            "l_linestatus": rng.choice(["F", " o "]),
            "l_shipdate": rng.choice(
                [*EDIT_TIMES, datetime(2024, 2, 19, 15, 51, 8, 1)]
            ),
        }
        for _ in range(60)
    ]
