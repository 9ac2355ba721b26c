"""Tests that jobs expressible in SQL return the same rows as their reference queries."""

import duckdb
import pytest

from spokewind.llm import jobs
from spokewind.sources.tables import table_path
from spokewind.statements import load_statement
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.nearest_vectors, jobs.benchmark_overlap]
)
def test_job_matches_reference_sql(unbroadcast, medium_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(table_path(medium_dir, name)).create_view(name)
        expected = conn.sql(load_statement(job)).to_arrow_table()
    assert_same_rows(job(unbroadcast, medium_dir), expected)
