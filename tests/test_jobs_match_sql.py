"""Tests that every job with an exact result matches its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from spokewind.catalog import discover_jobs
from spokewind.operators import graph, skew, spatial
from spokewind.statements import has_statement

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if has_statement(job)
}
JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if name not in JOBS_WITH_SQL
}

MAX_CONCURRENT_JOBS = 6


class Scenario(NamedTuple):
    """The data directory fixture, Spark options and threshold overrides used to run all jobs."""

    folder: str
    options: dict[str, str] = {}
    limits: tuple = ()


SCENARIOS = {
    "generated tables": Scenario("medium_dir"),
    "awkward tables in many files and another time zone": Scenario(
        "scattered_dir", {"spark.sql.session.timeZone": "Europe/Paris"}
    ),
    "awkward tables as if huge and skewed": Scenario(
        "awkward_dir",
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
        (
            (skew, "SMALL_GROUP_ROWS", 1),
            (skew.SkewStats, "is_hot", True),
            (spatial, "CROWD", 3),
            (graph, "EDGES_PER_BLOCK", 5),
        ),
    ),
    "empty tables": Scenario("empty_dir"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def started(request, spark) -> Iterator[tuple[str, dict[str, Future]]]:
    """Submit the selected jobs and yield the data directory and a future for each job.

    The jobs are small, so they benefit from running concurrently.
    """
    scenario = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(scenario.folder)
    session = spark.newSession()
    for option, value in scenario.options.items():
        session.conf.set(option, value)
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    job_names = [case["name"] for case in cases if case.get("started") == request.param]

    def run_job(name: str):
        return JOBS_WITH_SQL[name](session, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch:
        for override in scenario.limits:
            patch.setattr(*override)
        pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS_WITHOUT_SQL[name](spark, empty_dir).count() == 0
