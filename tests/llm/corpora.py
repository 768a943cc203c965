"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.workspace import create_local_df

DOCS_DDL = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "anchors bucket component copies count document draw guess key kept label lines n node part "
    "rank row score size target text_hash tokens weight a cell failed found id is_content links "
    "phrase"
).split()


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus colliding columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded, DOCS_DDL).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra"))
    )


def labels(spark, column: str, rows) -> DataFrame:
    return create_local_df(spark, rows, f"doc_id bigint, {column} int")


def words(seed, n: int, syllables: str = "ka lo mi nu pe ra si to vu be") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n)
    ]


def generate_text(seed, n: int, *syllables: str) -> str:
    return " ".join(words(seed, n, *syllables))


LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\r\n"),
    (-4, "12 34 !?"),
    (-5, "e\u0301 İ 😀\x00 한국어\u00a0中文"),
    (-6, "x" * 5_000),
    (-7, LONG_TEXT),
    (-8, "this row comes twice"),
    (-8, "this row comes twice"),
    (-9, "one id"),
    (-9, "with two texts"),
    (None, "a row without an id"),
    (None, None),
]
EDGE_CASE_IDS = [row[:1] for row in EDGE_CASE_ROWS]
