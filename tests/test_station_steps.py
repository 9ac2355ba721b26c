"""Tests for running the station pipeline steps individually, end to end and after a crash."""

from pathlib import Path

import pytest

from spokewind.plans.station_steps import STEPS, station_steps_run
from tests.comparing import collect_sorted_rows
from tests.exports import current, read_export
from tests.samples import make_file_lines, record, make_snapshot
from tests.stopping import SimulatedCrash, stop_before_finishing

EXPECTED_SUMMARY = [
    (1, "landed", 12),
    (2, "formatted", 12),
    *((3, f"count_{level}", 1 if level < 3 else 2) for level in range(1, 10)),
    (4, "preview", 10),
    (5, "between_dates", 8),
    (5, "contract", 11),
    (6, "contract_week", 7),
    (7, "locations", 2),
]


@pytest.fixture
def data_dir(data_with) -> str:
    rows = [make_snapshot(f"2016-08-{day}") for day in range(21, 32)] + [
        make_snapshot(contract_name="Lyon")
    ]
    return data_with(
        station_dump_lines=make_file_lines({"w1.json": [*map(record, rows), "{"]})
    )


def test_downstream_steps_read_only_upstream_outputs(
    spark, data_dir, empty_dir, out_dir
):
    summary = []
    for step in STEPS:
        source_dir = data_dir if step == 1 else empty_dir
        summary += collect_sorted_rows(
            station_steps_run(spark, source_dir, out_dir, steps=[step])
        )
    assert summary == EXPECTED_SUMMARY
    assert len(read_export(current(spark, f"{out_dir}/steps/contract_week"))[1]) == 7
    landed_dir = current(spark, f"{out_dir}/steps/landed")
    assert spark.read.parquet(f"{landed_dir}/quarantine").first().line == "{"


def test_resumed_run_recomputes_only_uncommitted_outputs(spark, data_dir, out_dir):
    with stop_before_finishing("count_5"), pytest.raises(SimulatedCrash):
        station_steps_run(spark, data_dir, out_dir)
    assert (
        collect_sorted_rows(station_steps_run(spark, data_dir, out_dir))
        == EXPECTED_SUMMARY
    )
    folders = {
        name: current(spark, f"{out_dir}/steps/{name}")
        for _, name, _ in EXPECTED_SUMMARY
    }
    assert [name for name, folder in folders.items() if not folder.endswith("1")] == [
        "count_5"
    ]


def test_rerun_picks_up_new_input_and_is_otherwise_a_noop(
    spark, data_dir, data_with, out_dir
):
    initial_dir = data_with(
        station_dump_lines=make_file_lines({"w0.json": [record(make_snapshot())]})
    )
    station_steps_run(spark, initial_dir, out_dir)
    assert (
        collect_sorted_rows(station_steps_run(spark, data_dir, out_dir))
        == EXPECTED_SUMMARY
    )
    written_paths = set(Path(out_dir).rglob("*"))
    assert (
        collect_sorted_rows(station_steps_run(spark, data_dir, out_dir))
        == EXPECTED_SUMMARY
    )
    assert set(Path(out_dir).rglob("*")) == written_paths


def test_interrupted_redo_is_completed_by_next_run(spark, data_dir, out_dir):
    station_steps_run(spark, data_dir, out_dir, [1, 7])
    with stop_before_finishing("locations"), pytest.raises(SimulatedCrash):
        station_steps_run(spark, data_dir, out_dir, [1, 7], redo=[7])
    for _ in range(2):
        station_steps_run(spark, data_dir, out_dir, [1, 7])
        assert current(spark, f"{out_dir}/steps/locations").endswith("3")
    assert current(spark, f"{out_dir}/steps/landed").endswith("1")


def test_subset_is_recomputed_when_settings_change(spark, data_dir, out_dir):
    def run_one_day_subset(day: str) -> tuple:
        summary_df = station_steps_run(
            spark, data_dir, out_dir, [1, 2, 5], ["one_day"], day=day
        )
        return collect_sorted_rows(summary_df)[-1]

    assert run_one_day_subset("2016-08-24") == (5, "one_day", 2)
    assert run_one_day_subset("2016-12-24") == (5, "one_day", 0)


def test_step_error_names_missing_upstream_output(spark, data_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="'landed'"):
        station_steps_run(spark, data_dir, out_dir, steps=[2])


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"steps": [8]}, r"1 \(land\), .* 7 \(locations\)"),
        ({"subsets": ["two-day"]}, "contract, one_day, between_dates"),
    ],
)
def test_invalid_option_error_lists_valid_choices(spark, data_dir, settings, message):
    with pytest.raises(ValueError, match=message):
        station_steps_run(spark, data_dir, **settings)
