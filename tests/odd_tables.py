"""Small synthetic campaign tables that cover edge cases and data quality issues."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from propensity.campaign import EXPORT_HEADER, TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2024, 1, 1)
HISTORY_IDS = range(-5, 900)
OPEN_IDS = range(880, 1200)
# Covers case, whitespace, NFC/NFD forms of one word, and a pair whose sort order flips in UTF-16.
EDGE_CASE_CATEGORIES = [
    None,
    "",
    " ",
    "Married",
    "séparé",
    "séparé",
    "～",
    "\U0001f600",
]

# Edge-case and deliberately malformed CSV lines, mapped to their expected parse status.
EDGE_CASE_LINES = {
    "1,married,primary,no,yes,10,cellular,100,1,no": "good",
    '"2","a, ""b""","",no,yes,"+007",\\,-0,"",""""': "good",
    '3," x ",\\N,null,"back\\",2147483647,#,,,': "good",
    "-9223372036854775808,,,,,-2147483648,,,,": "good",
    "": "skipped",
    "   ": "skipped",
    "\t": "bad",
    " \t ": "bad",
    "\x0c": "bad",
    "\x1a": "bad",
    "\x00\x00": "bad",
    EXPORT_HEADER: "bad",
    "# transfer interrupted": "bad",
    ",married,primary,no,yes,10,cellular,100,1,no": "bad",
    "9223372036854775808,married,primary,no,yes,10,cellular,100,1,no": "bad",
    "4,married,primary,no,yes,2147483648,cellular,100,1,no": "bad",
    "5,married,primary,no,yes, 10,cellular,100,1,no": "bad",
    "6,married,primary,no,yes,1e3,cellular,100,1,no": "bad",
    "7,married,primary,no,yes,10,cellular,١٢,1,no": "bad",
    "8,married,primary,no,yes,10,cellular,100,1.0,no": "bad",
    '9,mar"ried,primary,no,yes,10,cellular,100,1,no': "bad",
    '10,"married"x,primary,no,yes,10,cellular,100,1,no': "bad",
    '11, "married",primary,no,yes,10,cellular,100,1,no': "bad",
    '12,married,primary,no,yes,10,cellular,100,1,"no': "bad",
    "13,married,primary,no,yes,10,cellular,100,1": "bad",
    "14,married,primary,no,yes,10,cellular,100,1,no,": "bad",
}


def build() -> dict[str, pa.Table]:
    rng = random.Random(7)
    history = [_generate_call(rng, call_id) for call_id in HISTORY_IDS]
    train_call, test_call = history[12], history[10]
    for call in (train_call, test_call):
        call.update(balance=700, duration=180, campaign=2, y="no")
    history[11].update(balance=2**31 - 1, duration=-(2**31))
    for number, call in enumerate(history[20:40]):
        call["contact"] = f"typo {number}"
    open_calls = [_generate_call(rng, call_id) for call_id in OPEN_IDS]
    for call in open_calls[::25]:
        call["marital"] = "widowed"
    tables = {
        "bank_calls": _with_duplicates(rng, history + [test_call] * 30, hot=train_call),
        "open_calls": _with_duplicates(rng, open_calls, hot=open_calls[51]),
        "score_log": _generate_score_log(rng),
        "outcome_updates": _generate_updates(rng, history + open_calls),
        "export_lines": _generate_export_lines(rng),
        "branches": [
            {"branch_id": number, "branch_name": f"Branch {number % 3}", "area": area}
            for number, area in enumerate(
                ["north", "north", None, "", "south"], start=1
            )
        ],
    }
    return {name: to_arrow_table(name, rows) for name, rows in tables.items()}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write(folder: Path, tables: Mapping[str, pa.Table], num_files: int = 2) -> None:
    """Append each table's rows to its directory as ``num_files`` new Parquet part files."""
    for name, table in tables.items():
        table_folder = Path(folder, f"{name}.parquet")
        table_folder.mkdir(parents=True, exist_ok=True)
        start_index = len(list(table_folder.iterdir()))
        rows_per_file = math.ceil(len(table) / num_files)
        for index in range(num_files):
            part = table.slice(index * rows_per_file, rows_per_file)
            pq.write_table(part, table_folder / f"part-{start_index + index}.parquet")


def _generate_call(rng: random.Random, call_id: int) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def sample_category(*common_values):
        return (
            rng.choice(EDGE_CASE_CATEGORIES)
            if rng.random() < 0.04
            else rng.choice(common_values)
        )

    # No rows are loaded in April, leaving a gap in the monthly data.
    called_at = START + timedelta(
        days=rng.choice([0, 20, 130]), hours=rng.randrange(600)
    )
    duration = int(rng.expovariate(1 / 200)) - 5
    housing = sample_category("yes", "no")
    is_positive = rng.random() < duration / 900 + (0.15 if housing == "no" else -0.05)
    return {
        "call_id": call_id,
        "customer_id": maybe_null(rng.randrange(300)),
        "branch_id": rng.choice(
            [1] * 12 + [2, 3, 4] * 4 + [None, 77, 100 + call_id % 9]
        ),
        "called_at": maybe_null(called_at),
        "loaded_at": called_at + timedelta(hours=rng.choice([0, 0, 0, 5, 700])),
        "marital": sample_category("married", "married", "single", "divorced"),
        "education": sample_category("primary", "secondary"),
        "in_default": sample_category("no", "10", "9"),
        "housing": housing,
        "balance": maybe_null(max(int(rng.expovariate(1 / 1000)) - 80, -1)),
        "contact": sample_category("cellular", "telephone"),
        "duration": maybe_null(duration),
        "campaign": maybe_null(rng.choice([0, 1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 999])),
        "y": _generate_outcome(rng, is_positive),
        "agent_note": rng.choice([None, None, "", 'said "later",\nthen hung up']),
    }


def _generate_outcome(rng: random.Random, is_positive: bool) -> str | None:
    if rng.random() < 0.05:
        return rng.choice([None, "YES", "no ", "pending"])
    return "yes" if is_positive else "no"


def _with_duplicates(rng: random.Random, rows: list[dict], hot: dict) -> list[dict]:
    """Return the rows in random order with duplicates, skewed so ``hot`` is about a third of them."""
    skewed_rows = rows + rng.sample(rows, len(rows) // 20) + [hot] * (len(rows) // 2)
    rng.shuffle(skewed_rows)
    return skewed_rows


def _generate_score_log(rng: random.Random) -> list[dict]:
    scorers = {
        "smooth": lambda probability: probability,
        "Smooth": lambda probability: 0.5 + probability * 1e-7,
        "steps": lambda probability: round(probability, 1),
        "flat": lambda probability: 0.5,
        "one_class": lambda probability: probability,
        "broken": lambda probability: rng.choice([None, math.nan, -1.0, 1.5]),
        "\U0001f600": lambda probability: rng.choice([probability, math.nan]),
    }
    model_names = [name for name in scorers for _ in range(150)] + ["tiny"] * 3
    entries = []
    for score_id, name in zip(rng.sample(range(10**6), len(model_names)), model_names):
        probability = rng.random()
        entries.append(
            {
                "score_id": score_id,
                "call_id": rng.choice([3, rng.randrange(200), rng.randrange(1000)]),
                "model_name": name,
                "data_split": rng.choice(["train"] * 5 + ["test"] * 3 + [None, "Test"]),
                "scored_at": START + timedelta(hours=12 * rng.randrange(40)),
                "contact": rng.choice(["cellular", "Cellular", None]),
                "campaign": rng.choice([0, 1, 2, None]),
                "y": _generate_outcome(
                    rng, name != "one_class" and rng.random() < probability
                ),
                "score": scorers.get(name, scorers["smooth"])(probability),
            }
        )
    entries[0].update(y="yes", data_split="train")
    return _with_duplicates(rng, entries, hot=entries[0])


def _generate_updates(rng: random.Random, calls: list[dict]) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    delays = [
        -epsilon,
        timedelta(0),
        timedelta(days=3),
        timedelta(days=30),
        timedelta(days=30) + epsilon,
    ]
    updates = []
    for update_id in rng.sample(range(10**6), 700):
        call = rng.choice([calls[-2], rng.choice(calls), rng.choice(calls[-300:])])
        decided_at = (call["called_at"] or START) + rng.choice(delays)
        updates.append(
            {
                "update_id": update_id,
                "call_id": (
                    call["call_id"] if rng.random() < 0.95 else rng.randrange(3) << 21
                ),
                "decided_at": None if rng.random() < 0.1 else decided_at,
                "loaded_at": decided_at,
                "y": _generate_outcome(rng, rng.random() < 0.3),
            }
        )
    return _with_duplicates(rng, updates, hot=updates[0])


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def generate_csv_line(call_id: int) -> str:
        call = _generate_call(rng, call_id)
        values = [
            call[name]
            for name in EXPORT_HEADER.replace("default", "in_default").split(",")
        ]
        return ",".join("" if value is None else str(value) for value in values)

    valid_lines = [generate_csv_line(call_id) for call_id in range(100, 700)]
    lines_by_file = {
        "desk 1+2 (100%).csv": [*EDGE_CASE_LINES, *valid_lines[:50]],
        "desk3.csv": valid_lines + valid_lines[:5],
        "header_only.csv": [],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate([EXPORT_HEADER, *lines], start=1)
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]
