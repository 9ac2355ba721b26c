"""Tests for weather job outputs and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spokewind.plans.weather_flow import weather_end_to_end
from spokewind.weather import monthly_files
from spokewind.weather.climate import weather_gap_fill
from spokewind.weather.mix import weather_mix
from spokewind.weather.monthly_files import weather_monthly_load, weather_months_combine
from tests.comparing import collect_sorted_rows
from tests.exports import current
from tests.samples import (
    CALENDAR_HEADER,
    REPORT_HEADER,
    make_day_cells,
    make_file_lines,
    on,
    make_page,
    make_report_line,
)
from tests.stopping import SimulatedCrash, stop_before_finishing

FILES = {
    "net/08.csv": [
        REPORT_HEADER,
        make_report_line("2016-08-31 00:00", t="290.15", u="80"),
        make_report_line("2016-08-31 03:00", t="292.15", u="mq"),
        make_report_line("2016-08-31 03:00", site="7149"),
    ],
    "net/09.csv": [
        REPORT_HEADER,
        make_report_line("2016-08-31 21:00"),
        make_report_line("2016-09-01 00:00"),
    ],
    "other/09.csv": [
        REPORT_HEADER,
        make_report_line("2016-09-01 00:00", site="00042", u="07149"),
    ],
}


def test_writes_detail_and_summary_per_source_file(spark, data_with, out_dir):
    data_dir = data_with(weather_lines=make_file_lines(FILES))
    combined_df = weather_months_combine(spark, data_dir, out_dir)

    assert collect_sorted_rows(
        combined_df.select("file_name", "date", "avg_temperature", "avg_humidite")
    ) == [
        ("net/08.csv", on("2016-08-31"), 18.0, 0.8),
        ("net/09.csv", on("2016-08-31"), 10.0, 0.5),
        ("net/09.csv", on("2016-09-01"), 10.0, 0.5),
    ]
    for table, expected_counts in {"detail": [2, 2], "daily": [1, 2]}.items():
        partition_dirs = sorted(
            Path(out_dir).glob(f"monthly/07149/files/*/{table}/file=*")
        )
        assert [
            spark.read.parquet(str(path)).count() for path in partition_dirs
        ] == expected_counts
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        weather_months_combine(spark, data_dir, out_dir)


def test_only_uncommitted_files_are_loaded_after_crash(
    spark, data_with, out_dir, monkeypatch
):
    monkeypatch.setattr(monthly_files, "FILES_PER_COMMIT", 1)
    with stop_before_finishing("files", occasion=2), pytest.raises(SimulatedCrash):
        weather_monthly_load(
            spark, data_with(weather_lines=make_file_lines(FILES)), out_dir
        )

    detail_df = weather_monthly_load(
        spark, data_with(weather_lines=make_file_lines(FILES)), out_dir
    )
    assert collect_sorted_rows(detail_df.groupBy("file_name").count()) == [
        ("net/08.csv", 2),
        ("net/09.csv", 2),
    ]
    # August was committed, so it is written once; September was interrupted, so it is written again.
    partition_dirs = Path(out_dir).glob("monthly/07149/files/*/detail/file=*")
    file_names = sorted(
        spark.read.parquet(str(path)).first().file_name for path in partition_dirs
    )
    assert file_names == ["net/08.csv", "net/09.csv", "net/09.csv"]


def test_modified_truncated_or_restored_file_is_reloaded(spark, data_with, out_dir):
    for humidities in (["25", "50"], ["25", "75"], [], ["25", "50"]):
        lines = [
            REPORT_HEADER,
            *(make_report_line("2016-08-31", u=u) for u in humidities),
        ]
        data_dir = data_with(weather_lines=make_file_lines({"08.csv": lines}))
        detail_df = weather_monthly_load(spark, data_dir, out_dir)
        assert collect_sorted_rows(detail_df.select("humidite")) == [
            (int(u) / 100,) for u in humidities
        ]


def test_weather_mix_fans_out_duplicate_dates_and_drops_unmatched_dates(
    spark, tmp_path
):
    calendar_lines = [
        CALENDAR_HEADER,
        "2016-08-31;Rain;22;15;T",
        "2016-08-31;;25",
        "2016-09-02;Fog",
    ]
    weather_files = {f"weather_lines/{name}": lines for name, lines in FILES.items()}
    for name, lines in (
        weather_files | {"calendar_lines/07149.csv": calendar_lines}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))

    assert collect_sorted_rows(
        weather_mix(spark, str(tmp_path)).drop("date", "avg_ff", "avg_humidite")
    ) == [
        (10.0, "", 25.0, None, None),
        (10.0, "Rain", 22.0, 15.0, None),
        (18.0, "", 25.0, None, None),
        (18.0, "Rain", 22.0, 15.0, None),
    ]


@pytest.mark.parametrize(
    "output", ["site_calendar", "files", "combined", "site_weather"]
)
def test_pipeline_resumes_and_uses_latest_complete_page(
    spark, data_with, out_dir, output
):
    pages = [
        make_page(9, "2016/8", [make_day_cells("Old")] * 31, fetched="2016-09-01"),
        make_page(1, "2016/8", [make_day_cells("Tied")] * 31, fetched="2016-09-02"),
        make_page(2, "2016/8", [make_day_cells("Rain")] * 31, fetched="2016-09-02"),
        make_page(3, "2016/8", [make_day_cells("Short")] * 30, fetched="2016-09-03"),
        make_page(4, "2016/9", [make_day_cells("Long")] * 31),
    ]
    data_dir = data_with(weather_lines=make_file_lines(FILES), calendar_pages=pages)
    with stop_before_finishing(output), pytest.raises(SimulatedCrash):
        weather_end_to_end(spark, data_dir, out_dir)

    joined_df = weather_end_to_end(spark, data_dir, out_dir).select(
        "file_name", "date", "weather"
    )
    assert collect_sorted_rows(joined_df) == [
        (name, on("2016-08-31"), "Rain") for name in list(FILES)[:2]
    ]
    assert [path.parent.name for path in Path(out_dir).rglob("v000002")] == [output]


def test_pipeline_rerun_ingests_new_pages_files_and_lines(spark, data_with, out_dir):
    pages = [
        make_page(1, "2016/8", [make_day_cells("Rain")] * 31),
        make_page(2, "2016/9", [make_day_cells()] * 30),
    ]
    initial_lines = make_file_lines({"net/08.csv": FILES["net/08.csv"][:2]})
    weather_end_to_end(
        spark, data_with(weather_lines=initial_lines, calendar_pages=pages[:1]), out_dir
    )

    full_data_dir = data_with(
        weather_lines=make_file_lines(FILES), calendar_pages=pages
    )
    joined_df = weather_end_to_end(spark, full_data_dir, out_dir).select(
        "avg_temperature", "weather"
    )
    assert collect_sorted_rows(joined_df) == [
        (10.0, "Clear"),
        (10.0, "Rain"),
        (18.0, "Rain"),
    ]


def test_gap_fill_distributes_long_gap_across_partitions(spark, data_with):
    reports = [
        REPORT_HEADER,
        make_report_line("1916-08-01"),
        make_report_line("2016-08-01"),
    ]
    filled_df = weather_gap_fill(
        spark, data_with(weather_lines=make_file_lines({"08.csv": reports}))
    )
    partition_sizes = [
        count
        for _, count in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 36_525 * 8 + 1
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_gap_fill_interpolates_only_gaps_up_to_twelve_hours(spark, data_with):
    kelvin_by_time = {"01 01:30": "273.15", "01 13:30": "281.15", "02 03:00": "283.15"}
    reports = [
        make_report_line(f"2016-08-{time}", t=kelvin)
        for time, kelvin in kelvin_by_time.items()
    ]
    data_dir = data_with(
        weather_lines=make_file_lines({"08.csv": [REPORT_HEADER, *reports]})
    )
    assert [
        row[2:] for row in collect_sorted_rows(weather_gap_fill(spark, data_dir))
    ] == [
        *((celsius, "interpolated") for celsius in (1.0, 3.0, 5.0, 7.0)),
        *[(None, "missing")] * 4,
        (10.0, "observed"),
    ]
