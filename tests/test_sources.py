"""Tests for text file readers and crash-safe output writers."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from spokewind.sources import files, tables
from spokewind.sources.changes import fingerprint
from spokewind.sources.delimited import read_records
from spokewind.sources.outputs import (
    VersionedOutput,
    read_delimited,
    write_delimited,
    write_table,
)
from spokewind.sources.scratch import (
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from spokewind.sources.text_files import read_lines
from tests.comparing import collect_sorted_rows
from tests.samples import at, make_file_lines, on

FIRST, SECOND = on("2016-08-01"), on("2016-08-02")


def test_read_records_uses_per_file_header(spark):
    lines_by_file = {
        "x": ["a;b;a;", '1;"2;3;', "a;b;a;", "", "4", ";;;;;"],
        "y": ["c;b", "a;b;a;"],
    }
    lines_df = spark.createDataFrame(
        make_file_lines(lines_by_file), tables.FILE_LINE_SCHEMA
    )
    assert collect_sorted_rows(
        read_records(lines_df, "file_name", ["a", "b"]).drop("line")
    ) == [
        ("x", 2, "1", '"2', 4),
        ("x", 5, "4", None, 1),
        ("x", 6, "", "", 6),
        ("y", 2, None, "b", 4),
    ]


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "net a+b/50%.csv": [f"line {n}" * (n % 3) for n in range(900)],
        "z.gz": ["é", "", "z"],
    }
    for name, lines in lines_by_file.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    actual = collect_sorted_rows(read_lines(session, str(tmp_path)))
    assert actual == [tuple(row.values()) for row in make_file_lines(lines_by_file)]


def test_delimited_output_round_trips_through_spark_and_csv_module(spark, out_dir):
    texts = [
        "a;b",
        'say "x"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        " padded ",
        "駅é",
        "#1",
    ]
    rows = [(text, n, at("2016-08-01 01:02:03.000004")) for n, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "text string, n int, time timestamp_ntz")
    assert write_delimited(df, out_dir) == len(rows)
    assert collect_sorted_rows(read_delimited(spark, out_dir, df.schema)) == sorted(
        rows
    )

    csv_texts = []
    for part_path in Path(out_dir).glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            csv_texts += [
                row["text"] for row in csv.DictReader(csv_file, delimiter=";")
            ]
    assert sorted(csv_texts) == sorted(texts)


@pytest.mark.parametrize("write", [write_table, write_delimited])
def test_write_to_existing_path_raises_and_preserves_contents(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_only_committed_version_replaces_current_version(spark, out_dir):
    versions = VersionedOutput(spark, out_dir)

    def write(folder: str) -> None:
        files.write_text(spark, f"{folder}/content", "x")

    assert versions.current() is None
    first_version = versions.ensure(write, day="monday")
    write(uncommitted_version := versions.begin())
    assert versions.ensure(write, day="monday") == first_version
    assert versions.superseded() == []
    assert versions.ensure(write, day="friday") not in (
        first_version,
        uncommitted_version,
    )
    assert versions.superseded() == [first_version, uncommitted_version]


def test_current_version_is_resolved_without_directory_listing(
    spark, out_dir, monkeypatch
):
    versions = VersionedOutput(spark, out_dir)
    versions.begin()
    monkeypatch.delattr(files, "child_names")
    for version_number in range(2, 20):
        versions.finish(versions.begin())
        assert versions.current() == f"{out_dir}/v{version_number:06d}"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(list(rows), "a int, b int"))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert fingerprint_rows((1, None), (2, 3)) != fingerprint_rows((None, 1), (2, 3))
    assert fingerprint_rows((2, 3)) != fingerprint_rows((2, 3), (2, 3), (2, 3))
