"""Test jobs on the generated corpus against reference SQL that shares no code or algorithm."""

import duckdb
import pytest

from ledgermill.llm.queries import benchmark_overlap, near_duplicate_groups
from ledgermill.llm.query_sql import BENCHMARK_OVERLAP_SQL, NEAR_DUPLICATE_GROUPS_SQL
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(
    ("job", "sql", "is_caught"),
    [
        (near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL, "component_id < doc_id"),
        (benchmark_overlap, BENCHMARK_OVERLAP_SQL, "contaminated"),
    ],
    ids=["near duplicates", "benchmark overlap"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql, is_caught):
    source_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        conn.sql(sql).create("expected")
        expected = conn.table("expected")
        actual_df = job(spark, str(source_dir))
        assert expected.filter(is_caught).fetchall()
        assert actual_df.columns == expected.columns
        assert to_sorted_tuples(actual_df) == expected.order("doc_id").fetchall()
