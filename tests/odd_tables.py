"""Small edge-case tables that satisfy the schemas but violate other assumptions about the data.

Values are sampled from short lists to produce key collisions, ties and nulls across all columns.
The malformed documents, error messages and API keys are synthetic test data.
"""

import itertools
import random
from datetime import date, datetime, timedelta

from tests import builders as build

RESPONDENTS = ["HOT", "HOT", "HOT", "R1", "r1", "R1 ", "", "É", "\U0001f50c", "Ａ"]
FUELS = ["GAS", "GAS", "gas", "GAS ", " sun", "ſun", "WND", "a.b`c"]
ZONES = ["East", "East", "West", ""]
NAMES = [None, "", "  ", "Ünited", " üNITED ", "Other"]
STATES = [
    None,
    "ZZ",
    "Alpha",
    "alpha",
    "St. Beta",
    "d'Or",
    "Éva",
    "A|B",
    "",
    "\U0001f50c",
    "Ａ",
]
SECTORS = [None, "ALL", "ALL", "RES", "RES", "res", "COM"]
UNITS = [None, "MWh", "mwh", ""]
AMOUNTS = [
    None,
    None,
    0,
    0,
    1,
    1,
    2,
    3,
    -1,
    "0.000001",
    "-0.000003",
    "7.5",
    "123456789012.123457",
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 2, 29),
    *(date(2024, 12, 29) + timedelta(offset) for offset in range(12)),
    *(date(2025, 1, 30) + timedelta(offset) for offset in range(5)),
    date(2025, 2, 20),
]
MISTYPED_DAYS = [date(25, 3, 1), date(9999, 12, 31)]
MONTHS = [
    None,
    "2024-01-01",
    "2024-02-01",
    "2025-01-01",
    "2025-01-01",
    "2025-01-15",
    "2025-02-01",
]
# Shortly before the hour skipped when daylight saving time starts in North America.
DST_START_NIGHT = datetime(2025, 3, 9, 0, 30)

EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "1,250",
    "12d",
    True,
    " 7 ",
    "+1.5e2",
    "1e12",
    "12.0",
    12.5,
]
EDGE_CASE_VALUES += ["2025-02-30"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    build.response_json(None),
    build.response_json([1]),
]
API_KEY_TEXTS = [
    "api_key=",
    "api_key=abc&api_key=d\ve",
    "API_KEY=x",
    "?x_api_key=é\u00a0y z",
    "nothing",
]


def make_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    generation_by_key = {
        _key(row): row for row in (_random_generation(rng) for _ in range(900))
    }
    sales = [_random_sale(rng) for _ in range(400)]
    return {
        "fuel_generation": list(generation_by_key.values()),
        "retail_sales": sales + sales[:60] + sales[:1] * 200,
        "generation_arrivals": _random_arrivals(
            rng, _random_generation, ["period", "respondent", "timezone"]
        ),
        "retail_arrivals": _random_arrivals(rng, _random_sale, []),
        "landed_files": _files(rng),
        "feed_pages": _random_pages(rng),
        "workflow_runs": _random_runs(rng),
        "task_attempts": _random_attempts(rng),
        "dashboard_views": _random_views(rng),
    }


def _key(row):
    return row["period"], row["respondent"], row["fuel_type"], row["timezone"]


def _random_generation(dice):
    choice = dice.choice
    row = build.generation(
        choice(DAYS), choice(AMOUNTS), choice(RESPONDENTS), choice(FUELS), choice(ZONES)
    )
    return row | {"respondent_name": choice(NAMES), "value_units": choice(UNITS)}


def _random_sale(dice):
    choice = dice.choice
    row = build.sale(
        choice(MONTHS),
        choice(AMOUNTS),
        choice(STATES),
        choice(SECTORS),
        choice(AMOUNTS),
    )
    row["state_id"] = choice(STATES)
    return row | {"customers": choice([None, 3]), "sales_units": choice(UNITS)}


def _random_arrivals(dice, make_row, nullable_columns):
    """Generate shuffled batch rows with duplicates, about a third of which share one hot key."""
    measure_columns = ("value", "sales", "revenue")
    hot_row = make_row(random.Random(7))
    hot_key = {
        name: value for name, value in hot_row.items() if name not in measure_columns
    }
    rows = []
    for batch, pos in itertools.product(range(-2, 10), range(60)):
        row = make_row(dice) | (hot_key if dice.random() < 1 / 3 else {})
        if dice.random() < 0.02:
            row["period"] = dice.choice(MISTYPED_DAYS)
        if nullable_columns and dice.random() < 0.1:
            row[dice.choice(nullable_columns)] = None
        rows.append(
            build.arrival(
                row, batch * 2**40, pos, DST_START_NIGHT + timedelta(minutes=30 * batch)
            )
        )
    rows += dice.choices(rows, k=80)
    dice.shuffle(rows)
    return rows


def _random_records(dice, feed, count, start_index=0):
    if feed == "sales":
        records = build.sales_records(
            count, dice.choice(["2025-01", "2024-12"]), start_index
        )
    else:
        period = str(dice.choice(DAYS[2:5] * 3 + MISTYPED_DAYS))
        records = build.generation_records(
            count, period, start_index, dice.randint(-5, 50)
        )
    for _ in range(dice.choice([0, 0, 0, 1, 3]) if records else 0):
        record = dice.choice(records[:3])
        field = dice.choice([*record, "period", "value", "customers", "Period"])
        match dice.randrange(5):
            case 0:
                record.pop(field, None)
            case 1:
                records = [
                    {key: value for key, value in r.items() if key != field}
                    for r in records
                ]
            case 2:
                records[-1] = dict(record)
            case _:
                record[field] = dice.choice(EDGE_CASE_VALUES)
    return records


def _files(dice):
    files = []
    for file_id in dice.sample(range(1000), 90):
        feed = dice.choice(["generation", "generation", "sales", "sales", "other"])
        content = _random_records(
            dice, feed, dice.choice([0, 1, 99, 100, 100, 100, 110])
        )
        if dice.random() < 0.15:
            valid_json = build.response_json(content)
            content = dice.choice(
                [*MALFORMED_BODIES, valid_json[:-1], valid_json + "x"]
            )
        metadata = {
            "run_id": dice.choice([None, 1, 2, 3, 4, 5, 999]),
            "workflow": dice.choice(["north", "North", "../up", "_a b%20/é*", ""]),
            "data_date": dice.choice([None, *DAYS[:3]]),
        }
        files.append(build.landed_file(file_id, content, feed, **metadata))
    return files


def _random_pages(dice):
    days = ["2024-12-01", "2024-12-31", *(f"2025-01-{day:02d}" for day in range(1, 12))]
    page_attempts = []
    page_size_patterns = [
        [0],
        [5],
        [50, 50, 0],
        [50, 50, 7],
        [50, 50, 7, 50],
        [50, 50],
        [60, 49],
    ]
    requests = itertools.product(["generation", "sales"], ["north", "É"], days)
    for feed, workflow, data_date in requests:
        page_sizes = dice.choice(page_size_patterns)
        for page_no, size in enumerate(page_sizes):
            for _ in range(dice.choice([0, 2, 2, *[1] * 15])):
                content = _random_records(dice, feed, size, 60 * page_no)
                metadata = {
                    "feed": feed,
                    "workflow": workflow,
                    "http_status": dice.choice([None, 503, *[200] * 25]),
                    "request_url": dice.choice(API_KEY_TEXTS),
                }
                content = (
                    dice.choice(MALFORMED_BODIES) if dice.random() < 0.04 else content
                )
                page_attempts.append(
                    build.page(
                        len(page_attempts), page_no, content, 50, data_date, **metadata
                    )
                )
    return page_attempts


def _random_runs(dice):
    time_suffixes = [
        "T19:00:00+00:00",
        "T23:59:59-11:00",
        " 19:00:00",
        "",
        "t19:00:00",
        "0T",
    ]
    days = [f"2025-01-{day:02d}" for day in range(1, 14)]
    days += ["2025-02-30", "2025-1-5", "2024-06-01"]
    return [
        build.run(
            run_id,
            dice.choice(days) + dice.choice(time_suffixes),
            dice.choice(["success", "failed", "failed", "Failed", None]),
            dice.choice(["north", "É", "south"]),
        )
        for run_id in range(45)
    ]


def _random_attempts(dice):
    tasks = ["load_generation", "load_sales", "audit", "notify"]
    errors = [
        None,
        "",
        *API_KEY_TEXTS,
        "\U0001f4a5" * 990 + "api_key=" + "k" * 50 + " tail",
    ]
    attempts = []
    for run_id, task in itertools.product(range(50), tasks):
        for try_number in dice.sample(
            range(1, 200), 60 if run_id == 3 else dice.randrange(4)
        ):
            ended_at = DST_START_NIGHT + timedelta(
                seconds=dice.choice([-1, 0, 0.000001, 5, 5, 7200, 90000.5])
            )
            metadata = {
                "started_at": dice.choice(
                    [None, DST_START_NIGHT, DST_START_NIGHT, DST_START_NIGHT]
                ),
                "ended_at": dice.choice([None, ended_at, ended_at, ended_at]),
                "rows_loaded": dice.choice([None, 0, 120]),
                "error_text": dice.choice(errors),
            }
            status = dice.choice(["success", "success", "failed", "running", None])
            identifiers = len(attempts), run_id, task, try_number
            attempts.append(build.attempt(*identifiers, status, **metadata))
    return attempts


def _random_views(dice):
    def sample_filter_values(labels):
        return dice.choice(
            [None, None, [], [None], dice.choices([*labels, None, "unknown"], k=5)]
        )

    days = [None, None, date(2025, 1, 2), date(2025, 2, 1), *MISTYPED_DAYS]
    return [
        {
            "view_id": view_id,
            "start_date": dice.choice(days),
            "end_date": dice.choice(days),
            "fuels": sample_filter_values(FUELS),
            "states": sample_filter_values(STATES),
            "sectors": sample_filter_values(SECTORS),
            "sector_states": sample_filter_values(STATES),
        }
        for view_id in range(60)
    ]
