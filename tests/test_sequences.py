"""Tests that partitioned sequence operators match a single pass over each key's full history."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from spokewind.operators import skew
from spokewind.operators.sequences import asof_join, timeline
from tests.comparing import collect_sorted_rows
from tests.samples import at

SCHEMA = "key string, timestamp timestamp_ntz, id int, state string"
ORDER = ("timestamp", "id")
MAX_GAP = datetime.timedelta(minutes=90)


def make_histories() -> dict[str, list[tuple]]:
    """Build ordered rows per key with ties, null states, gaps near the limit and a hot timestamp."""
    rng = random.Random(1)
    ids = itertools.count()
    histories = {}
    for key, count in {"lone": 1, "calm": 150, "busy": 900}.items():
        time, state, histories[key] = at("2016-08-01 22:30"), "a", []
        for index in range(count):
            gap = (
                0
                if 100 < index < 800
                else rng.choice((0, 1800, 5400, 5400.000001, 90_000))
            )
            time += datetime.timedelta(seconds=gap)
            state = rng.choice(("a", "b", None)) if rng.random() < 0.1 else state
            histories[key].append(
                (key, time, next(ids), "a" if 200 < index < 600 else state)
            )
    return histories


@pytest.fixture(scope="module", params=["days", "ranges"])
def sliced(request, spark):
    rows = [row for history in make_histories().values() for row in history]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "ranges":
            patch.setattr(skew, "SMALL_GROUP_ROWS", 10)
        result = timeline(
            spark.createDataFrame(rows + rows[::3], SCHEMA), ["key"], ORDER
        )
    assert result.by_day == (request.param == "days")
    return result


def expected_adjacent_pairs() -> list[tuple[int, int]]:
    pairs = (
        pair
        for history in make_histories().values()
        for pair in itertools.pairwise(history)
    )
    return [(prev[2], curr[2]) for prev, curr in pairs if curr[1] - prev[1] <= MAX_GAP]


def all_ids() -> list[int]:
    return [row[2] for history in make_histories().values() for row in history]


def test_previous_row(sliced):
    expected = {row_id: prev_id for prev_id, row_id in expected_adjacent_pairs()}
    actual = collect_sorted_rows(sliced.with_previous(90).select("id", "previous.id"))
    assert actual == [(row_id, expected.get(row_id)) for row_id in all_ids()]


def test_next_row(sliced):
    expected = dict(expected_adjacent_pairs())
    actual = collect_sorted_rows(sliced.with_next(90).select("id", "next.id"))
    assert actual == [(row_id, expected.get(row_id)) for row_id in all_ids()]


def test_outline_contains_each_state_change_once(sliced):
    outline = sliced.outline("state").orderBy("id").collect()
    assert len({row.id for row in outline}) == len(outline) < len(all_ids()) / 2

    changes, last_boundary_by_key = [], {}
    for row in outline:
        prev = row.previous or last_boundary_by_key.get(row.key)
        if prev and prev.state != row.state:
            changes.append((prev.id, row.id))
        if row.at_edge:
            last_boundary_by_key[row.key] = row
    pairs = (
        pair
        for history in make_histories().values()
        for pair in itertools.pairwise(history)
    )
    assert changes == [(prev[2], curr[2]) for prev, curr in pairs if prev[3] != curr[3]]


@pytest.mark.parametrize("max_pause, only", [(None, None), (90, None), (90, "a")])
def test_runs(sliced, max_pause, only):
    expected = []
    for key, history in sorted(make_histories().items()):
        runs = [[history[0]]]
        for prev, row in itertools.pairwise(history):
            if row[3] != prev[3] or (max_pause and row[1] - prev[1] > MAX_GAP):
                runs.append([])
            runs[-1].append(row)
        next_times = [run[0][1] for run in runs[1:]] + [None]
        matching_runs = [
            pair for pair in zip(runs, next_times) if only in (None, pair[0][0][3])
        ]
        expected += [
            (key, run_number, run[0][3], run[0][1], run[-1][1], len(run), next_time)
            for run_number, (run, next_time) in enumerate(matching_runs, start=1)
        ]
    state_filter = F.col("state") == only if only else None
    assert (
        collect_sorted_rows(sliced.runs(["state"], max_pause, state_filter)) == expected
    )


def test_hot_timestamp_is_split_across_slices(spark):
    df = spark.range(180_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"),
        F.lit("2016-08-01").cast("timestamp_ntz").alias("timestamp"),
        "id",
    )
    slice_counts_df = timeline(df, ["key"], ORDER).rows.groupBy("key", "_slice").count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < 30_000


def test_heavily_duplicated_rows_are_deduplicated_before_slicing(spark):
    df = spark.range(180_000).select(
        F.greatest(F.col("id") - 60_000, F.lit(0)).alias("key"),
        F.lit("2016-08-01").cast("timestamp_ntz").alias("timestamp"),
    )
    result = timeline(df, ["key"], ["timestamp"])
    assert result.by_day and result.rows.count() == 120_000


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_asof_join_matches_latest_state_within_tolerance(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    start = at("2016-08-01 22:00")
    gaps = (1, 7, 299, 300, 600, 601, 5400, 5401, 9000)
    seconds = itertools.accumulate(rng.choices(gaps, k=120))
    states = [
        ("a", start + datetime.timedelta(seconds=s), s % 3 or None) for s in seconds
    ]
    offsets = [
        datetime.timedelta(seconds=s) for s in (-1e-6, 0, 0.5, 5400, 5400.000001)
    ]
    timestamps = sorted({time + offset for _, time, _ in states for offset in offsets})
    events = [("a", time) for time in timestamps] + [
        ("b", timestamps[9]),
        (None, timestamps[9]),
    ]

    def get_latest_state(key, time) -> tuple:
        recent = [
            s[1:] for s in states if s[0] == key and time - MAX_GAP <= s[1] <= time
        ]
        return recent[-1] if recent else (None, None)

    joined_df = asof_join(
        spark.createDataFrame(events, "key string, timestamp timestamp_ntz"),
        spark.createDataFrame(states, "key string, timestamp timestamp_ntz, value int"),
        ["key"],
        "since",
        90,
    )
    assert collect_sorted_rows(joined_df) == [
        (*event, *get_latest_state(*event)) for event in events
    ]
