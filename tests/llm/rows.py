"""Small documents made up for the tests: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

_random = random.Random(5)
WORDS = [*["the", "of", "and", "in", "is"] * 15, *("".join(_random.choices("abcdefghiklmnoprstuvw", k=_random.randint(2, 9))) for _ in range(800))]


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(n))


def texts() -> list[tuple[int | None, str | None]]:
    first, passage = prose(1, 300), prose(99, 60)
    changed = first.split(" ")
    changed[150] = "changed"
    return [
        (1, first), (2, first.replace(" ", " \t")), (3, " ".join(changed)), (4, prose(4, 60)),
        (5, None), (6, ""), (7, " \n\t"), (8, prose(8, 20_000)),
        (9, prose(9, 40) + passage + prose(10, 50)), (10, passage + prose(11, 30)),
        (11, "Grüße, 東京   𝒳 naïve　café " * 20), (12, "a b c"), (13, "spam ham " * 200),
        (14, prose(14, 80)), (14, prose(14, 80)), (None, prose(15, 70)), (16, "x" * 5000), (17, "# * | < > $ % &\n" * 30),
    ]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The texts with further columns, whose names the operators also use inside."""
    rows = texts() if rows is None else rows
    full = [(i, t, None if i in (3, None) else f"src{(i or 0) % 3}", len(t or ""), n, "x", None) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, "doc_id long, text string, source string, n_chars long, row long, name string, text_key string")
