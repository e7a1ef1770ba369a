"""Generators for small test tables dominated by edge cases.

All data is synthetic and deliberately dirty. Values are drawn from short lists so that ties,
duplicates and boundary values are common, and one hot key holds about a third of each table.
"""

import random
from datetime import date, datetime, timedelta

from beatledger.schemas import STANDARD_HEADER

# 02:30 on this day does not exist in the time zone of the `unusual_session` fixture.
DST_GAP_TIME = datetime(2021, 3, 14, 2, 30)

_PADDING = ["", "", "", "", " ", "\t", "\x1f", "\xa0", " \N{IDEOGRAPHIC SPACE}", "\x85"]
_TYPES = ["AFFRAY"] * 4 + [
    "Affray ",
    " affray",
    "ARSON",
    *"ABCÉ",
    "a\tb",
    "x\t",
    "",
    " ",
]
_LOCATIONS = [
    *["ROADWAY"] * 6,
    *["ROADWY", "CAFÉ", "CAFE", "BOAT, BARGE", 'THE "DEN"', "夜市", "\U0001f600", ""],
]
_BLOCKS = ["INTAKE"] * 4 + [
    " intake ",
    "1 ASH RD",
    "2 ELM RD",
    "3 OAK RD",
    "\xa04 FIR RD",
    "",
    "ｚ",
]
_FLAGS = ["true", "true", "TRUE", "false", "False", " true", "1", "yes", ""]
_NUMBERS = [
    "7",
    "007",
    "12",
    "",
    " 3 ",
    "-4",
    "1.5",
    "9" * 9,
    "9" * 10,
    "9" * 18,
    "9" * 19,
    "٣",
]
_TIMES = [
    *["03/14/2021 02:30:00 AM", "12/31/2019 12:00:00 AM", "02/29/2020 12:59:59 PM"] * 5,
    *["02/29/2021 01:00:00 PM", "01/01/1899 01:00:00 AM", "01/01/1900 01:00:00 AM"],
    *["01/02/2015 00:05:00 AM", "01/02/2015 13:05:00 PM", "01/02/2015 01:05:60 PM"],
    *["01/02/2015 01:05:00 pm", " 01/02/2015 01:05:00 PM", "1/2/15", "14/38/2020"],
    *["2015-01-02", "01/02/ 10:00", "1/2/\t2016", "1/2/2017/9", "a/b/C", ""],
]
_HEADERS = [
    STANDARD_HEADER,
    STANDARD_HEADER,
    STANDARD_HEADER.lower(),
    STANDARD_HEADER.replace("Description,Location", " LOCATION ,Description"),
    "Id,Case Number,Date",
    '"ID",Case Number,Date',
]
_COUNTS = [
    "1",
    "1",
    "2",
    "0",
    "-3",
    "+3",
    "007",
    " 5",
    "\t6",
    "1.5",
    "1e3",
    "1,000",
    "",
    "1\t2",
]
_HUGE_COUNTS = [
    str(2**40),
    str(2**63),
    str(-(2**63) - 1),
    "0" * 30 + "4",
    "٣",
    "1_0",
    "+",
    "1L",
]
_HOUR_STEPS = [
    0,
    0,
    0,
    0,
    6,
    12,
    18,
    24,
    168,
    336,
    720,
    1440,
    24 * 365,
    24 * 730,
    24 * 1100,
]


def generate_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory."""
    rng = random.Random(seed)
    files = ["big.csv"] * 3 + [
        "a b.csv",
        "_c%20+.csv",
        "d/é.csv",
        "",
        "E.csv",
        "f.csv",
        "g.csv",
    ]
    raw_lines = generate_raw_lines(rng, size)
    updates = [_random_update(rng, update_id, size) for update_id in range(size)]
    return {
        "incident_lines": [
            {"line_id": line_id, "source_file": rng.choice(files), "line": text}
            for line_id, text in zip(rng.sample(range(-size, size), size), raw_lines)
        ],
        "sample_lines": [
            {"line_id": line_id, "line": text}
            for line_id, text in enumerate(generate_raw_lines(rng, 60))
        ],
        "count_lines": [_random_count_line(rng, line_id) for line_id in range(size)],
        "incident_records": [
            _random_incident(rng, incident_id) for incident_id in range(-3, size)
        ],
        "incident_updates": updates
        + rng.choices(updates, k=size // 5)
        + [updates[0]] * 20,
        "districts": [
            {
                "district_id": district_id,
                "district_name": f"D{district_id}",
                "residents": residents,
            }
            for district_id, residents in enumerate(
                [1000, 1000, 0, None, 3000, 500, -1], start=1
            )
        ],
        "type_renames": [_random_rename(rng) for _ in range(14)],
    }


def generate_raw_lines(rng: random.Random, count: int) -> list[str]:
    """Generate raw export lines, including many duplicates."""
    lines: list[str] = []
    for _ in range(count):
        text = (
            rng.choice(lines[:8]).strip()
            if lines and rng.random() < 0.3
            else _random_raw_line(rng)
        )
        lines.append(rng.choice(_PADDING) + text + rng.choice(_PADDING))
    return lines


def _random_raw_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice([*_HEADERS, "", ",", '""', "ID"])
    values = [
        rng.choice(["1", "1", "001", "2", "3", "4", "5", "6", rng.choice(_NUMBERS)]),
        rng.choice(["C-1", " c-1\t", "C-2", "", f"C-{rng.randrange(99)}"]),
        rng.choice(_TIMES),
        rng.choice(_BLOCKS),
        "PHONE",
        rng.choice(_TYPES),
        rng.choice(
            ["seen"] * 9 + ["", ' said "no", left ', 'long, "very" long ' * 1200]
        ),
        rng.choice(_LOCATIONS),
        *rng.choices(_FLAGS, k=2),
        *rng.choices(_NUMBERS, k=4),
        rng.choice(_TIMES),
    ]
    fields = [
        (
            '"' + value.replace('"', '""') + '"'
            if {*',"'} & {*value} or rng.random() < 0.02
            else value
        )
        for value in values
    ]
    corruption_draw = rng.random()
    if corruption_draw < 0.15:
        fields = fields[: rng.randrange(1, 15)]
    elif corruption_draw < 0.2:
        fields += ["extra", ""]
    elif corruption_draw < 0.27:
        fields[rng.randrange(15)] = rng.choice(
            ['"open', 'mid"dle', '"a"b', ' "a"', '"""', "#7.0"]
        )
    return ",".join(fields)


def _random_count_line(rng: random.Random, line_id: int) -> dict:
    key = rng.choice(
        ["a", "a", "a", "A", "a ", " a", "é", '"b', "", f"k{rng.randrange(40)}"]
    )
    count = rng.choice(_COUNTS + _HUGE_COUNTS)
    report = rng.choice(["type", "type", "block", "007", "a/b c", "", "once"])
    month = 1 if report == "once" else rng.choice([1, 2, 3, 4])
    return {
        "line_id": line_id,
        "report": report,
        "run_date": date(2024, month, 1),
        "line": key + rng.choice(["\t"] * 9 + [" "]) + count + rng.choice(_PADDING),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    offset_hours = sum(rng.choices(_HOUR_STEPS, k=2))
    return DST_GAP_TIME + timedelta(
        hours=offset_hours, microseconds=rng.choice([0] * 6 + [1, -1, 999_999])
    )


def _random_incident(rng: random.Random, incident_id: int) -> dict:
    x_m, y_m = rng.choice(
        [(1000, 1000)] * 5
        + [
            (1200, 1000),
            (1120, 1160),
            (1121, 1160),
            (1300, 1400),
            (1, 1),
            (0, 0),
            (-5, 9),
        ]
        + [(2**31 - 1, 2**31 - 1), (rng.randrange(1, 9000), rng.randrange(1, 9000))]
        + [(rng.randrange(700, 1400), rng.randrange(700, 1400))] * 2
    )
    values = {
        "case_number": rng.choice(
            ["C-0", " c-0 ", "", *[f"C-{rng.randrange(600)}"] * 9]
        ),
        "occurred_at": _random_timestamp(rng),
        "street_block": rng.choice(_BLOCKS),
        "report_channel": rng.choice(["PHONE", "PATROL", ""]),
        "primary_type": rng.choice([*_TYPES, "two\nlines", "NONE"]),
        "description": rng.choice(["seen", "", ' said "no",\r\nleft ', "back\\slash"]),
        "location_type": rng.choice([*_LOCATIONS, "\N{BYTE ORDER MARK}yard", "end\r"]),
        "arrest": rng.random() < 0.4,
        "domestic": rng.random() < 0.2,
        "beat_id": rng.randrange(12),
        "district_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99]),
        "x_m": x_m,
        "y_m": y_m,
        "updated_at": _random_timestamp(rng),
    }
    non_null_values = {
        column: value for column, value in values.items() if rng.random() > 0.06
    }
    return {"incident_id": incident_id, **non_null_values}


def _random_update(rng: random.Random, update_id: int, size: int) -> dict:
    incident_id = 1 if rng.random() < 1 / 3 else rng.randrange(size - 50, size + 30)
    return _random_incident(rng, incident_id) | {
        "update_id": update_id,
        "received_at": datetime(2025, 1, 6)
        + timedelta(
            days=rng.choice([0, 3, 7, 14, 35]), microseconds=rng.choice([-1, 0, 1])
        ),
        "change_kind": rng.choice(
            ["insert", "insert", "update", "update", "delete", "DELETE"]
        ),
        "updated_at": _random_timestamp(rng),
    }


def _random_rename(rng: random.Random) -> dict:
    names = ["A", " a", "B", "C", "D", "E", "AFFRAY", "arson ", "É", "", None]
    return {
        "old_name": rng.choice(names),
        "new_name": rng.choice(names),
        "renamed_on": rng.choice(
            [None, date(2020, 1, 1), date(2020, 1, 1), date(2021, 1, 1)]
        ),
    }
