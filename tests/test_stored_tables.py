"""Tests for versioned tables and the incremental jobs that merge deliveries into them."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.jobs import deliveries
from skyledger.sinks import versioned
from skyledger.sinks.versioned import VersionedTable, job_table
from skyledger.sources.tables import read_stored
from tests.helpers import assert_rows, day, flight_table, physical_plan, write_file

FLIGHT = {
    "flight_date": day("2008-01-10"),
    "crs_dep_time": 700,
    "carrier": "C1",
    "flight_num": "7",
    "origin": "AAA",
    "dest": "BBB",
}


def values(spark, **values_by_key: int):
    return spark.range(1, numPartitions=1).select(
        F.stack(
            F.lit(len(values_by_key)),
            *(F.lit(item) for pair in values_by_key.items() for item in pair),
        ).alias("key", "value")
    )


def test_upsert_keeps_latest_row_and_is_idempotent(spark, output):
    VersionedTable(spark, output).upsert(values(spark, a=1, b=1), ["key"], 0)
    VersionedTable(spark, output).upsert(values(spark, b=2, c=2), ["key"], 1)
    VersionedTable(spark, output).upsert(values(spark, b=9), ["key"], 1)
    assert_rows(read_stored(spark, output), [("a", 1), ("b", 2), ("c", 2)])
    assert "EqualTo(key,b)" in physical_plan(
        read_stored(spark, output).filter("key = 'b'")
    )
    with pytest.raises(RuntimeError, match="another checkpoint"):
        VersionedTable(spark, output).upsert(values(spark, b=9), ["key"], 0)


def test_lookup_filters_table_before_shuffle(spark, output):
    table = VersionedTable(spark, output)
    table.upsert(values(spark, a=1, b=1), ["key"], 0)
    table.upsert(values(spark, b=2, c=2), ["key"], 1)
    matched_df = table.read(among=values(spark, b=0, z=0))
    plan = physical_plan(matched_df)
    assert plan.index(") BroadcastHashJoin") < plan.index(") Exchange")
    assert_rows(matched_df, [("b", 2)])


def test_uncommitted_write_is_not_visible(spark, output):
    VersionedTable(spark, output).upsert(values(spark, a=1), ["key"], 0)
    with mock.patch.object(
        storage, "commit_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        VersionedTable(spark, output).upsert(values(spark, a=9, z=9), ["key"], 1)
    assert_rows(read_stored(spark, output), [("a", 1)])
    table = VersionedTable(spark, output)
    table.upsert(values(spark, a=2), ["key"], 1)
    assert_rows(table.read(), [("a", 2)])
    assert len(table.unused_folders()) == 1


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = VersionedTable(spark, output)
    second_writer = VersionedTable(spark, output)
    first_writer.append(values(spark, a=1), "one")
    with pytest.raises(FileExistsError):
        second_writer.append(values(spark, a=2), "two")
    assert_rows(read_stored(spark, output), [("a", 1)])


def test_compaction_limits_folder_count_and_retains_folders_from_previous_runs(
    spark, output
):
    VersionedTable(spark, output).upsert(values(spark, k0=0, last=0), ["key"], 0)
    (previous_run_folder,) = Path(output).glob("rows-*")
    table = VersionedTable(spark, output, retention_seconds=0)
    with mock.patch.object(versioned, "FOLDERS_PER_GENERATION", 3):
        for write_id in range(1, 11):
            table.upsert(
                values(spark, **{f"k{write_id}": write_id, "last": write_id}),
                ["key"],
                write_id,
            )
    expected = [*((f"k{write_id}", write_id) for write_id in range(11)), ("last", 10)]
    assert_rows(table.read(), expected)
    assert len(set(Path(output).glob("rows-*")) - {previous_run_folder}) == 3
    assert table.unused_folders() == [str(previous_run_folder)]
    table.compact()
    assert_rows(table.read(), expected)
    assert "Exchange" not in physical_plan(table.read())
    assert table.holds(10)


def write_flight_batch(
    spark, folder: Path, loaded_on: str, *row_overrides: dict
) -> str:
    rows = [
        FLIGHT | {"loaded_on": day(loaded_on)} | overrides
        for overrides in row_overrides
    ]
    flight_table(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_delivery_merges_independently_and_idempotently(spark, tmp_path, output):
    january_path = write_flight_batch(
        spark,
        tmp_path / "january",
        "2008-01-31",
        *({"arr_delay": delay} for delay in (0.0, 0.0, 0.014)),
    )
    february_path = write_flight_batch(
        spark, tmp_path / "february", "2008-02-01", {"arr_delay": 0.014}
    )
    for delivery_path in january_path, february_path, january_path:
        result_df = deliveries.incremental_route_delay(spark, delivery_path, output)
    assert_rows(result_df, [("AAA", "BBB", "C1", 4, 0.01, day("2008-02-01"))])


@pytest.mark.parametrize(
    "job", [deliveries.incremental_route_delay, deliveries.flight_corrections_upsert]
)
def test_new_rows_in_already_merged_month_are_rejected(spark, tmp_path, output, job):
    flights_path = write_flight_batch(
        spark, tmp_path / "flights", "2008-01-11", {"arr_delay": 0.0}
    )
    merged_rows = job(spark, flights_path, output).collect()
    assert job(spark, flights_path, output).collect() == merged_rows
    write_flight_batch(spark, tmp_path / "flights", "2008-01-12", {"arr_delay": 100.0})
    with pytest.raises(deliveries.ChangedDeliveryError, match="2008-01 has 2 rows"):
        job(spark, flights_path, output)
    assert job_table(spark, output).version == 1


def test_redelivery_accepts_reordered_lines_but_rejects_changed_content(
    spark, tmp_path, output
):
    lines = ["2008-01-05,0700,C1,1,AAA,BBB,5", "2008-01-06,0700,C1,2,AAA,BBB,5"]
    path = tmp_path / "2008-01" / "a.csv"
    merged_rows = deliveries.incremental_best_legs(
        spark, write_file(path, lines), output
    ).collect()
    assert_rows(
        deliveries.incremental_best_legs(spark, write_file(path, lines[::-1]), output),
        merged_rows,
    )
    for changed_lines in [*lines, lines[0]], [lines[0], lines[0]]:
        with pytest.raises(deliveries.ChangedDeliveryError):
            deliveries.incremental_best_legs(
                spark, write_file(path, changed_lines), output
            )


def test_interrupted_merge_leaves_table_readable_and_resumes(spark, tmp_path, output):
    flights_path = tmp_path / "flights"
    write_flight_batch(
        spark,
        flights_path,
        "2008-01-11",
        {"flight_id": 9, "arr_delay": 5.0},
        {"flight_id": 8, "dest": None},
    )
    corrections = (
        {"flight_id": 1, "arr_delay": 7.0},
        {"flight_id": 2},
        {"flight_id": 3, "dest": None},
    )
    write_flight_batch(spark, flights_path, "2008-02-11", *corrections)
    original_upsert = VersionedTable.upsert

    def fail_february_upsert(table, df, keys, write_id):
        if write_id == "2008-02":
            raise InterruptedError
        original_upsert(table, df, keys, write_id)

    with mock.patch.object(
        VersionedTable, "upsert", fail_february_upsert
    ), pytest.raises(InterruptedError):
        deliveries.flight_corrections_upsert(spark, str(flights_path), output)
    assert_rows(
        job_table(spark, output).read().select("flight_id", "arr_delay", "versions"),
        [(9, 5.0, 1)],
    )
    current_df = deliveries.flight_corrections_upsert(spark, str(flights_path), output)
    assert_rows(current_df.select("flight_id", "arr_delay", "versions"), [(2, None, 3)])
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("flight_id"), [(8,), (3,)]
    )


def test_late_arriving_leg_replaces_stored_leg_only_if_better(spark, tmp_path, output):
    lines_by_delivery = {
        "2008-01": [
            "2008-01-05,0700,C1,1,AAA,BBB,5",
            "2008-01-06,0700,C1,2,AAA,BBB,5",
            "0001-01-01,1,C1,3,A,B,0",
        ],
        "2008-02": [
            "2008-01-05,700,C1,1,AAA,BBB,5.0",
            "2008-01-06,0800,C1,4,AAA,BBB,4",
            "9999-12-31,1,C1,5,A,B,0",
        ],
    }
    for delivery, lines in lines_by_delivery.items():
        result_df = deliveries.incremental_best_legs(
            spark, write_file(tmp_path / delivery / "a.csv", lines), output
        )
    assert dict(result_df.select("flight_num", "delivery").collect()) == {
        "1": "2008-01",
        "3": "2008-01",
        "4": "2008-02",
        "5": "2008-02",
    }
