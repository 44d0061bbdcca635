"""A small edge-case dataset with ties, nulls, duplicates, boundary timestamps and control characters.

All data is synthetic, and the text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from mendwatch.columns import POST_READINGS, PRE_READINGS
from tests.plant import (
    append_rows,
    make_machine,
    format_order_no,
    make_department_period,
    make_report_request,
    write_plant,
)

COMPANIES = ["C1", "C1", "C1", "C2"]
SHOP_MACHINES = [f"PR1-{number}" for number in range(5)]
MACHINES = (
    SHOP_MACHINES * 2
    + ["PR1-0"] * 5
    + ["PT1-1", "PT1-2", "ÖL1-1", "𝔸𝔹ℂ-1", "pr1-0", "XX9-1", "P", "", None]
)
ELEMENTS = ["E01", "E01", "E01", "E02", "", None]
FORMS = ["CBM-V01"] * 6 + ["CBM-O02", "CBM-T03", "CBM-v01", "CBM-𝕍", "CBM-", "", None]
GROUPS = ["MECH"] * 4 + ["G_1", "G11", "M\\E", "50%", "ALL", "", None]
STATUSES = (
    ["SNC"] * 7
    + ["DATC", "DAMC", "SNAC"] * 2
    + ["OPEN", "PEND", "PEND", "CANC", "snc", " SNC", "", None]
)
VERDICTS = [
    "NORMAL",
    "ALERT",
    "ALARM",
    "ALARM",
    " alarm ",
    "ALARM\t",
    "STOPPED",
    "",
    None,
]
NUMERIC_VALUES = [
    0.0,
    0.005,
    -0.004,
    -1.0,
    1.0,
    1.5,
    2.675,
    4.4,
    4.45,
    4.5,
    11.1,
    11.2,
    None,
]
EDGE_CASE_TEXTS = [
    "Replace bearing",
    " replace \t BEARING\r\n",
    "a\tb",
    "a b",
    "a\nb",
    "a\rb",
    'gap 1/8"',
    "再点検",
    " ",
    "",
    None,
]
PLAIN_TEXTS = ["bearing changed"] * 12

# The run date, report date bounds, a DST transition in the test time zone, and placeholders.
BOUNDARY_TIMESTAMPS = [
    datetime(2020, 4, 1),
    datetime(2022, 1, 1),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 8, 1, 10),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 31),
    datetime(2023, 3, 31),
    datetime(2023, 7, 1),
    datetime(2023, 8, 1, 10),
]
ONE_MICROSECOND = timedelta(microseconds=1)
OFFSETS = [
    timedelta(days=days) + micros * ONE_MICROSECOND
    for days in (0, 0, 1, 7, 30)
    for micros in (-1, 0, 0, 1)
]
OUTLIER_TIMESTAMPS = [None, None, datetime(1969, 12, 31, 23), datetime(2030, 12, 31)]


def _random_timestamp(
    rng: random.Random, base_time: datetime | None = None
) -> datetime | None:
    return (
        rng.choice(OUTLIER_TIMESTAMPS)
        if rng.random() < 0.06
        else (base_time or rng.choice(BOUNDARY_TIMESTAMPS)) + rng.choice(OFFSETS)
    )


def _random_check(rng: random.Random, num_orders: int) -> dict:
    start = _random_timestamp(rng)
    end = _random_timestamp(rng, start)
    order_reference = (
        f"see {format_order_no(rng.randrange(num_orders))}7 and {format_order_no(1)}"
    )
    scale = rng.choice([1, 1, 1, 1, 10, None])
    return {
        "work_order_no": format_order_no(
            0 if rng.random() < 0.15 else rng.randrange(num_orders)
        ),
        "comp_code": rng.choice(COMPANIES),
        "equipment_code": rng.choice(MACHINES),
        "element_code": rng.choice(ELEMENTS),
        "form_code": rng.choice(FORMS),
        "grp": rng.choice(GROUPS),
        "status": rng.choice(STATUSES),
        "done_on": _random_timestamp(rng),
        "start_time": start,
        "end_time": end,
        "close_date": _random_timestamp(rng, end),
        "health1": rng.choice(VERDICTS),
        "health2": rng.choice(VERDICTS),
        **{
            name: scale and (value := rng.choice(NUMERIC_VALUES)) and value * scale
            for name in PRE_READINGS + POST_READINGS
        },
        "man_hours": rng.choice(NUMERIC_VALUES),
        "analysis": rng.choice(EDGE_CASE_TEXTS),
        "countermeasure": rng.choice(EDGE_CASE_TEXTS),
        "work_done": rng.choice(EDGE_CASE_TEXTS + PLAIN_TEXTS),
        "remarks": rng.choice(EDGE_CASE_TEXTS + [order_reference] * 12),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _make_departments() -> list[dict]:
    run_date = date(2023, 8, 1)
    return [
        make_department_period(),
        make_department_period(),
        make_department_period(
            start_date=date(2019, 1, 1), close_date=date(9999, 12, 31)
        ),
        make_department_period(
            "DCEN", start_date=date(2022, 3, 13), close_date=date(2022, 12, 31)
        ),
        make_department_period(
            "DAAA", start_date=date(2022, 3, 13), close_date=date(2022, 3, 14)
        ),
        make_department_period(None),
        make_department_period("DPT", code="PT1", close_date=run_date),
        make_department_period("DPÖ", code="ÖL1", start_date=run_date),
        make_department_period("", code="𝔸𝔹ℂ"),
        make_department_period("DP", code="P"),
        make_department_period("DNO", code=""),
        make_department_period("DX", code="XX9", start_date=None),
        make_department_period(
            "DX", code="XX9", start_date=date(2023, 1, 1), close_date=date(2021, 1, 1)
        ),
        make_department_period("D2", comp_code="C2"),
        make_department_period("D3", comp_code="C2"),
        make_department_period(
            "D2", comp_code="C2", code="PT1", start_date=date(2023, 8, 2)
        ),
    ]


def _make_report_requests() -> list[dict]:
    variants = [
        {},
        {"grp": "G_1"},
        {"grp": "M\\E"},
        {"grp": "M\\%"},
        {"grp": "all"},
        {"grp": ""},
        {"dept_code": None},
        {"dept_code": "%", "shop": "_", "check_type": "_"},
        {"shop": "%1", "requested_at": datetime(2023, 8, 1, 23)},
        {"comp_code": "C2", "check_type": "V", "to_date": date(2030, 12, 31)},
        {"from_date": None, "check_type": None},
        {"from_date": date(2023, 1, 1), "check_type": "U"},
        {
            "from_date": date(1900, 1, 1),
            "to_date": date(9999, 12, 31),
            "requested_at": datetime(2023, 7, 1),
        },
    ]
    users = ["ana", "a/../b", "ü ser*", "x.y", "%41", "ANA"]
    return [
        make_report_request(request_id, users[request_id % len(users)], **overrides)
        for request_id, overrides in enumerate(variants)
    ]


def generate_messy_changes(seed: int = 2) -> list[dict]:
    rng = random.Random(seed)
    load_times = [
        datetime(2023, 7, day) + micros * ONE_MICROSECOND
        for day in (1, 8, 11, 16, 21, 30)
        for micros in (-1, 0, 1)
    ]
    change_numbers = [-(2**63), 2**63 - 1, *rng.sample(range(1000), 150)]
    changes = [
        {
            "change_no": change_no,
            "loaded_at": rng.choice(load_times),
            **_random_check(rng, 70),
        }
        for change_no in change_numbers
    ]
    return _add_duplicates(rng, changes)


def generate_messy_checks(seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    return _add_duplicates(rng, [_random_check(rng, 500) for _ in range(600)])


def write_messy_master_data(data_dir: Path) -> str:
    rng = random.Random(3)
    machine_codes = sorted(set(MACHINES) - {None})
    equipment = [
        make_machine(
            rng.choice(EDGE_CASE_TEXTS),
            code=rng.choice(machine_codes),
            comp_code=rng.choice(COMPANIES),
        )
        for _ in range(20)
    ]
    elements = [
        make_machine(
            rng.choice(EDGE_CASE_TEXTS),
            code=rng.choice(ELEMENTS[:-1]),
            equipment_code=rng.choice(machine_codes),
        )
        for _ in range(25)
    ]
    elements.append(make_machine("never checked", code="E09", equipment_code="PR1-0"))
    return write_plant(
        data_dir,
        departments=_make_departments(),
        equipment=_add_duplicates(rng, equipment),
        elements=_add_duplicates(rng, elements),
        report_requests=_make_report_requests(),
    )


def write_messy_plant(data_dir: Path) -> str:
    write_messy_master_data(data_dir)
    for batch_slice in (slice(0, None, 2), slice(1, None, 2)):
        append_rows(data_dir, "checks", generate_messy_checks()[batch_slice])
        append_rows(data_dir, "check_changes", generate_messy_changes()[batch_slice])
    return str(data_dir)
