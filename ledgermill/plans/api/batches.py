"""Write effects as one narrow Parquet batch per type and merge the batches into one wide table."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode_outer,
    from_json,
    map_keys,
    md5,
    to_json,
)
from pyspark.sql.types import StructType

from ledgermill.operators.nested import unnest_records
from ledgermill.sinks.tables import empty_table, save_table
from ledgermill.sources.landed import API_RESPONSES
from ledgermill.sources.responses import get_successful_pages
from ledgermill.workspace import materialize, output_folder, run_concurrently

_RECORD_KEY = ("url", "position")
_INTEGER_FIELDS = ("type_i", "weight")

# Columns that are always present in the merged table, even if no batch contains them.
_MERGED_SCHEMA = """
    url string, position int, id string, type string, account string, amount string,
    asset_type string, asset_code string, starting_balance string, `limit` string,
    home_domain string, name string, weight bigint
"""


def read_batches(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet batches with schema merging, always including the columns in ``schema``.

    Columns are matched by name, and those missing from a batch are filled with nulls. Empty
    batches and an empty ``paths`` list are supported.
    """
    empty_df = empty_table(spark, schema)
    if not paths:
        return empty_df
    merged = spark.read.parquet(*paths, mergeSchema=True)
    return empty_df.unionByName(merged, allowMissingColumns=True)


def write_batches_by_type(records: DataFrame, folder: str) -> list[str]:
    """Write JSON ``records`` as one batch per type, each with only the fields that occur in it."""
    parsed = records.select(
        *_RECORD_KEY, from_json("records", "map<string, string>").alias("fields")
    )
    # Hash the type to get the batch ID, since a type may be null, empty or an invalid folder name.
    type_hash = md5(to_json(array(col("fields")["type"])))
    staged = materialize(parsed.withColumn("batch", type_hash), partition="batch")
    field_names = staged.select(
        "batch", explode_outer(map_keys("fields")).alias("name")
    )
    batch_layouts = field_names.groupBy("batch").agg(collect_set("name")).collect()
    write_tasks = (
        partial(
            _write_batch,
            staged.filter(col("batch") == batch_id),
            layout,
            f"{folder}/{batch_id}",
        )
        for batch_id, layout in batch_layouts
    )
    return run_concurrently(records.sparkSession, *write_tasks)


def _write_batch(records: DataFrame, layout: Collection[str], path: str) -> str:
    save_table(records.select(*_RECORD_KEY, *map(_extract_field, sorted(layout))), path)
    return path


def _extract_field(name: str) -> Column:
    value = col("fields")[name].try_cast(
        "bigint" if name in _INTEGER_FIELDS else "string"
    )
    return value.alias(f"record_{name}" if name in _RECORD_KEY else name)


def union_batches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write successfully fetched effects by type, then union the batches despite schema drift."""
    pages = get_successful_pages(
        API_RESPONSES.read(spark, source), ["effects"], "records"
    )
    folder = output_folder(spark, output, "effects_by_type")
    paths = write_batches_by_type(unnest_records(pages, "records", ["url"]), folder)
    merged = read_batches(spark, paths, _MERGED_SCHEMA)
    columns = StructType.fromDDL(_MERGED_SCHEMA).names
    return merged.select(*columns).withColumnRenamed("limit", "trust_limit")
