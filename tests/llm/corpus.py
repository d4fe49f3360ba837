"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "record row place version spans terms text_key id row_key kept part before number so_far "
    "score label n_words hit_spans item_ids shard slot size host rule listed words n Start"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_preserves_input_columns(rows, replaced=()) -> None:
    """Assert that the conflicting input columns are unchanged, except those in ``replaced``."""
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    } == {"mine"}


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls, blanks, special characters, long texts and duplicate rows/ids."""
    return [
        (
            -7,
            "négatif İstanbul ΟΔΟΣ 😀 x\u00a0y\u2003z\x1cq\x00 it's  1234\r\n\x0bEnd ",
        ),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "one"),
        (9005, generate_text(9005, 30_000)),
        (9006, "ab" * 10_000),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9008, generate_text(9008, 40)),
        (9008, generate_text(9009, 40)),
        (None, generate_text(9010, 40)),
        (None, None),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
