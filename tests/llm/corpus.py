"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "a",
    "  two  spaces\u00a0and \u2003 others \u3000 ",
    "ÉCOLE École İSTANBUL ΟΔΟΣ e\u0301 \u0301x",
    "東京は晴れです。\n明日は雨 😀👍🏽 \x00 \x7f",
    "▁marks ▁ among▁words <s> </s> <unk> <|endoftext|> x<|startoftext|>y",
    "a" * 3000,
    "it's 12,345.6 -- they'll\r\nsee " * 40,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for the given arguments."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after its last batch."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise SystemError("the executor is gone")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one that needs quoting."""
    default_columns = ("row_high", "key_0", "fields", "row", "col", "_copy", "odd.name")
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*default_columns, *extra_columns))
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert column names are unique and the ``with_conflicting_columns`` defaults are intact."""
    assert len(set(df.columns)) == len(df.columns)
    conflicting_df = df.select(
        "row_high", "key_0", "fields", "row", "col", "_copy", "`odd.name`"
    )
    assert {value for row in conflicting_df.collect() for value in row} == {"mine"}


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dictionaries, sorted by ``key`` in ascending order with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def read_generated_rows(
    data_dir: Path, table_name: str, scale: str = "sf0.001"
) -> list[dict]:
    """Read a generated table as a list of dictionaries, sorted by its first column."""
    table = pq.read_table(data_dir / scale / f"{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def plain_words(text: str | None) -> list[bytes]:
    """Tokenize into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
