"""Tests for the CLI and the job catalog."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokewind.catalog import discover_jobs
from spokewind.cli import main
from tests.comparing import collect_sorted_rows
from tests.samples import make_file_lines, record, make_snapshot


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_unknown_command_error_lists_valid_commands(capsys):
    with pytest.raises(SystemExit):
        main(["station_fromat", "data"])
    assert "station_format" in capsys.readouterr().err


def test_unknown_step_error_lists_valid_steps(spark):
    with pytest.raises(SystemExit, match=r"known: 1 \(land\)"):
        main(["station_steps_run", "data", "--steps", "9"])


def test_passes_options_to_job_and_saves_result(spark, data_with, out_dir, capsys):
    data_dir = data_with(
        station_dump_lines=make_file_lines({"w1.json": [record(make_snapshot())]})
    )
    save_path = f"{out_dir}/summary"
    options = ["--out-dir", out_dir, "--steps", "1", "7", "--save", save_path]
    main(["station_steps_run", data_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(save_path)) == [
        (1, "landed", 1),
        (7, "locations", 1),
    ]
    assert "locations" in capsys.readouterr().out


def test_versions_command_lists_current_and_superseded_versions(
    spark, data_with, out_dir, capsys
):
    data_dir = data_with(station_snapshots=[make_snapshot()])
    for day in ("2016-08-24", "2016-08-25"):
        main(["station_subset_one_day", data_dir, "--out-dir", out_dir, "--day", day])
    capsys.readouterr()
    main(["versions", f"{out_dir}/one_day"])
    assert capsys.readouterr().out.splitlines() == [
        f"current {out_dir}/one_day/v000002",
        f"superseded {out_dir}/one_day/v000001",
    ]
