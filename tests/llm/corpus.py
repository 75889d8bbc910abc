"""Test data and helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.functions.columns import column
from propensity.sources.tables import create_dataframe

SYLLABLES = ["ta", "Re", "ñé", "mo", "SU", "ki", "ß", "語", "lo", "7"]
# Output and internal column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "_key",
    "__key",
    "_fields",
    "_spans",
    "_copy",
    "_range",
    "start",
    "words",
    "window",
    "size",
    "row",
    "bytes",
    "fingerprint",
    "spans",
    "kept",
    "n_words",
    "n_tokens",
    "Shard",
    "slot",
    "host",
    "rule",
    "verdict",
    "payload",
    "quality",
    "odd.name",
)


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(word_count)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "nul\x00byte no-break em \x1c\x85 🙂🙂 İß Σς é ́x It's <|endoftext|>"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 5000),
    (8, generate_text(8, 120)),
    (8, generate_text(8, 120)),
    (9, generate_text(9, 90)),
    (9, generate_text(10, 90)),
    (None, generate_text(11, 100)),
    (None, generate_text(12, 100)),
    (None, None),
    (-(2**63), generate_text(13, 70)),
    (2**63 - 1, generate_text(13, 70)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def assert_colliding_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that each column added by ``with_colliding_columns`` appears once and is unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved = [name for name in COLLIDING_COLUMN_NAMES if name not in replaced]
    assert set(collect_multiset(result.select(*map(column, preserved)))) == {
        tuple(preserved)
    }


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
