"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from skyledger import cli
from skyledger.sources.tables import read_stored
from tests.helpers import assert_rows, read_text_lines, write_file


def test_every_job_has_help(capsys):
    (commands,) = cli.build_parser()._subparsers._group_actions
    for name in commands.choices:
        with pytest.raises(SystemExit, match="0"):
            commands.choices[name].parse_args(["--help"])
        assert f"skyledger {name}" in capsys.readouterr().out


def test_find_trip_reads_best_legs_output(spark, tmp_path, output, capsys):
    legs = ["2008-01-01,0700,C1,1,AAA,BBB,5", "2008-01-03,1900,C1,2,BBB,CCC,-7"]
    cli.main(["best_legs", write_file(tmp_path / "extract" / "a.csv", legs), output])
    cli.main(["find_trip", f"{output}/table", "AAA", "BBB", "CCC", "2008-01-01"])
    assert "Total arrival delay: -2.0\n" in capsys.readouterr().out


def test_text_file_stream_runs_with_catch_up_trigger(spark, tmp_path, output):
    topic = write_file(
        tmp_path / "topic" / "a.txt", ["2008-03-03,1,0700,C1,AAA,BBB,3,4"]
    )
    cli.main(
        [
            "stream_route_arrival_delay",
            f"{topic}?format=text",
            output,
            "--trigger",
            "catch-up",
        ]
    )
    assert read_text_lines(output, "snapshot") == ["AAA,BBB 4.00"]


def test_named_query_writes_output_table(spark, small_data, output):
    cli.main(["query", "top_airports", small_data, output])
    assert spark.read.parquet(f"{output}/table").count() == 10


def test_compact_table_preserves_rows_and_lists_obsolete_directories(
    spark, tmp_path, output, capsys
):
    for month, delay in ("2008-01", 5), ("2008-02", 3):
        write_file(
            tmp_path / "extract" / month / "a.csv",
            [f"2008-01-01,0700,C1,1,AAA,BBB,{delay}"],
        )
    cli.main(["incremental_best_legs", str(tmp_path / "extract"), output])
    dirs_before_compaction = sorted(map(str, Path(output).glob("table/rows-*")))
    cli.main(["compact_table", f"{output}/table"])
    assert capsys.readouterr().out.split() == dirs_before_compaction
    assert_rows(
        read_stored(spark, f"{output}/table").select("arr_delay", "delivery"),
        [(3.0, "2008-02")],
    )
