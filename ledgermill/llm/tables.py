"""Definitions and readers for the corpus tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.landed import LandedTable

DOCUMENTS = LandedTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = LandedTable("pages", "page_id bigint, url string, html string")


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``, preserving the stored precision."""
    return spark.read.parquet(f"{source}/embeddings.parquet").select(
        "vec_id", "embedding"
    )


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the benchmark's ``item_id`` (numeric or string) and ``text`` columns."""
    return spark.read.parquet(f"{source}/benchmark.parquet").select("item_id", "text")
