"""Tests for streaming jobs' per-batch output and recovery. All messages, including malformed ones, are synthetic."""

import time
from pathlib import Path
from unittest import mock

import pytest

from skyledger.operators.delays import ROUTE_DEPARTURE
from skyledger.sinks.versioned import VersionedTable, job_table
from skyledger.sources.tables import table_path
from skyledger.streaming import delays, ingest, legs, traffic
from skyledger.streaming.replay import backfill
from skyledger.streaming.runner import CATCH_UP
from tests.helpers import assert_rows, table_rows, read_text_lines, trip_requests
from tests.odd_tables import write_table


class Run:
    """Test harness that runs a streaming job on a dedicated topic, restarting it for each group of messages."""

    def __init__(self, spark, folder: Path, job, *extra_inputs: str, **options):
        self.topic = folder / "topic"
        self.output = str(folder / "output")
        self.topic.mkdir()
        self._spark, self._sent = spark, 0
        self.start = lambda trigger: job(
            spark,
            str(self.topic),
            *extra_inputs,
            self.output,
            trigger=trigger,
            **options,
        )

    def publish(self, *payloads: str | None) -> None:
        rows = [
            {"message_id": message_id, "payload": payload}
            for message_id, payload in enumerate(payloads, self._sent)
        ]
        self._sent += len(payloads) + 1
        staging_path = self.topic / f"_{self._sent}.parquet"
        write_table(staging_path, "leg_messages", rows)
        staging_path.rename(self.topic / f"{self._sent}.parquet")

    def send(self, *payloads: str | None) -> None:
        self.publish(*payloads)
        self.start(CATCH_UP)

    def send_and_crash(self, *payloads: str | None) -> None:
        """Send messages and fail the job right after its first table commit, so Spark replays the batch on restart."""
        original_commit = VersionedTable._commit

        def commit_and_fail(table, head):
            original_commit(table, head)
            raise InterruptedError

        with mock.patch.object(VersionedTable, "_commit", commit_and_fail):
            with pytest.raises(Exception, match="InterruptedError"):
                self.send(*payloads)

    def table(self, name: str = "table"):
        return job_table(self._spark, self.output, name).read()

    def snapshot(self) -> list[str]:
        return read_text_lines(self.output, "snapshot")


def delay(
    minutes: float, carrier: str = "C1", weekday: int = 1, dest: str = "BBB"
) -> str:
    return f"2008-03-03,{weekday},0700,{carrier},AAA,{dest},{minutes},{minutes}"


def test_top_airports_writes_no_snapshot_until_an_airport_is_counted(spark, tmp_path):
    run = Run(spark, tmp_path, traffic.stream_top_airports, k=2)
    run.send(None, ",", "A,B,C")
    assert not Path(run.output, "snapshot").exists()
    run.send_and_crash("C,B", "C,A")
    run.send("C,")
    assert run.snapshot() == ["C 3", "A 1"]


def test_processing_time_trigger_refreshes_snapshot_while_query_is_active(
    spark, tmp_path
):
    run = Run(spark, tmp_path, traffic.stream_top_airports)
    query = run.start("200 milliseconds")
    try:
        for sent_count in 1, 2:
            run.publish("A,B")
            deadline = time.monotonic() + 120
            while (
                sum(batch.numInputRows for batch in query.recentProgress) < sent_count
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert run.snapshot() == [f"A {sent_count}", f"B {sent_count}"]
        assert query.isActive
    finally:
        query.stop()


def test_weekday_snapshot_always_has_seven_days(spark, tmp_path):
    run = Run(spark, tmp_path, delays.stream_weekday_arrival_delay)
    run.start(CATCH_UP)
    assert [line[-5:] for line in run.snapshot()] == [" 0.00"] * 7
    run.send(delay(4), delay(-4.25), delay(7, weekday=7), delay(9, weekday=8))
    empty_day_lines = [
        f"{prefix}DAY 0.00" for prefix in ("TUES", "WEDNES", "THURS", "FRI", "SATUR")
    ]
    assert run.snapshot() == ["MONDAY -0.12", *empty_day_lines, "SUNDAY 7.00"]


def test_replayed_batch_counts_once_and_duplicate_message_counts_twice(spark, tmp_path):
    mirror_path = str(tmp_path / "mirror")
    run = Run(
        spark,
        tmp_path,
        delays.stream_mean_delay,
        report=ROUTE_DEPARTURE,
        mirror=mirror_path,
    )
    run.send_and_crash(delay(9), delay(9), delay(1, dest="CCC"))
    run.send(delay(0))
    assert_rows(run.table(), [("AAA", "BBB", 6.0), ("AAA", "CCC", 1.0)])
    assert run.snapshot() == ["AAA,BBB 6.00", "AAA,CCC 1.00"]
    assert_rows(
        spark.read.parquet(mirror_path),
        [("AAA", "BBB", 9.0), ("AAA", "CCC", 1.0), ("AAA", "BBB", 6.0)],
    )


def test_carrier_snapshot_is_sorted_by_ascending_mean_delay(spark, tmp_path):
    run = Run(spark, tmp_path, delays.stream_carrier_ranking)
    run.send(delay(10, "C1"), delay(2, "C3"), delay(2.001, "C2"))
    assert run.snapshot() == ["C2 2.00", "C3 2.00", "C1 10.00"]


def test_carrier_outside_top_k_retains_its_state(spark, tmp_path):
    run = Run(spark, tmp_path, delays.stream_top_carriers_per_airport, k=1)
    run.send(delay(10, "C1"), delay(8, "C2"))
    assert_rows(run.table(), [("AAA", "C2", 1, 8.0)])
    run.send(delay(0, "C1"))
    assert_rows(run.table(), [("AAA", "C1", 1, 5.0)])


def test_restart_does_not_double_count_history(spark, tmp_path):
    history_path = tmp_path / "history.csv"
    history_path.write_text(
        "2008-01-01,2,0700,X,C1,AAA,BBB,0,3\n2008-01-01,2,0700,X,C1,AAA,CCC,0,8\n"
    )
    run = Run(
        spark,
        tmp_path,
        delays.stream_route_delay_with_history,
        history=str(history_path),
    )
    run.send_and_crash(delay(6))
    run.send(delay(9))
    assert_rows(
        run.table(), [("AAA", "BBB", "C1", 1, 2, 6.0), ("AAA", "CCC", "C1", 1, 0, 8.0)]
    )


def test_late_arriving_better_leg_updates_only_its_slot(spark, tmp_path):
    run = Run(spark, tmp_path, legs.stream_best_legs)
    run.send(
        "2008-01-01,0700,C1,1,AAA,BBB,5",
        "2008-01-01,1900,C1,2,AAA,BBB,5",
        "2008-06-01,1900,C1,3,AAA,BBB,0",
    )
    run.send("2008-01-01,800,C1,4,AAA,BBB,4.5", "2008-01-01,2000,C1,5,AAA,BBB,5")
    assert sorted(
        line
        for partition in Path(run.output, "snapshot").iterdir()
        for line in read_text_lines(partition)
    ) == [
        "A,2008-01-01,AAA,BBB 2008-01-01,1900,C1,2,AAA,BBB,5.00",
        "A,2008-06-01,AAA,BBB 2008-06-01,1900,C1,3,AAA,BBB,0.00",
        "B,2008-01-01,AAA,BBB 2008-01-01,0800,C1,4,AAA,BBB,4.50",
    ]


def test_batch_overwrites_only_affected_snapshot_partitions(spark, tmp_path):
    run = Run(spark, tmp_path, legs.stream_best_legs)

    def list_snapshot_files() -> set[Path]:
        return set(Path(run.output, "snapshot").glob("*/part-*"))

    run.send(*(f"2008-01-0{date},0700,C1,1,AAA,BBB,5" for date in (1, 2, 3)))
    files_before = list_snapshot_files()
    run.send_and_crash("2008-01-02,0700,C1,2,AAA,BBB,4")
    run.send()
    assert {path.parent.name for path in files_before ^ list_snapshot_files()} == {
        "flight_date=2008-01-02"
    }
    assert [path.read_text()[-5:] for path in sorted(list_snapshot_files())] == [
        "5.00\n",
        "4.00\n",
        "5.00\n",
    ]


def test_out_of_order_message_raises_unless_any_order_is_set(spark, tmp_path):
    run = Run(spark, tmp_path, legs.stream_best_leg_changes)
    run.send("2008-01-01,0700,C1,1,AAA,BBB,5")
    late_messages = [{"message_id": -1, "payload": "2008-01-01,0700,C1,1,AAA,BBB,3"}]
    write_table(run.topic / "late.parquet", "leg_messages", late_messages)
    with pytest.raises(Exception, match="Message -1 arrived after message 0"):
        run.start(CATCH_UP)
    legs.stream_best_leg_changes(
        spark, str(run.topic), run.output, trigger=CATCH_UP, any_order=True
    )
    assert_rows(
        run.table().select("message_id", "previous_delay"), [(0, None), (-1, 5.0)]
    )


def test_each_new_minimum_delay_is_logged_once(spark, tmp_path):
    def make_leg_payloads(*arr_delays: int) -> list[str]:
        return [f"2008-01-01,0700,C1,1,AAA,BBB,{arr_delay}" for arr_delay in arr_delays]

    run = Run(spark, tmp_path, legs.stream_best_leg_changes)
    run.send_and_crash(*make_leg_payloads(9, 9, 7, 8))
    run.send(*make_leg_payloads(8, 7, 6))
    changes_df = run.table().select("message_id", "arr_delay", "previous_delay")
    assert_rows(changes_df, [(0, 9.0, None), (2, 7.0, 9.0), (7, 6.0, 7.0)])


def test_change_log_rejects_messages_without_ids(spark, tmp_path, output):
    with pytest.raises(ValueError, match="no ids"):
        legs.stream_best_leg_changes(spark, f"{tmp_path}?format=text", output)


def test_trip_watch_resolves_new_requests_and_updates_existing_results(spark, tmp_path):
    requests_path = str(tmp_path / "requests")
    trip = "AAA,BBB,CCC,2008-01-01"
    run = Run(spark, tmp_path, legs.stream_trip_watch, requests_path)
    trip_requests(spark, trip, "AAA,BBB,CCC,9999-12-31", ",,,").write.parquet(
        requests_path
    )
    run.send("2008-01-01,0700,C1,1,AAA,BBB,5", "2008-01-03,1900,C1,2,BBB,CCC,5")
    assert dict(run.table().select("request_id", "total_delay").collect()) == {
        1: 10.0,
        2: None,
        3: None,
    }
    run.send_and_crash("2008-01-03,2000,C1,3,BBB,CCC,1")
    trip_requests(spark, trip, first_id=4).write.mode("append").parquet(requests_path)
    run.send()
    assert dict(run.table().select("request_id", "total_delay").collect()) == {
        1: 6.0,
        2: None,
        3: None,
        4: 6.0,
    }


def test_each_message_is_written_exactly_once_to_table_or_quarantine(spark, tmp_path):
    run = Run(spark, tmp_path, ingest.stream_flight_ingest)
    run.send_and_crash(delay(1), None, delay(1, weekday=8))
    run.send(delay(1), ",,,,,,,")
    assert_rows(
        run.table().select("message_id", "arr_delay"), [(0, 1.0), (4, 1.0), (5, None)]
    )
    assert_rows(
        run.table("quarantine"),
        [(1, None, "wrong_field_count"), (2, delay(1, weekday=8), "invalid_value")],
    )


def test_deduplicates_legs_across_restarts(spark, tmp_path):
    run = Run(spark, tmp_path, ingest.stream_distinct_legs)
    run.send("2008-06-01,0700,C1,7,AAA,BBB,0.00")
    run.send(
        "2008-06-01,700,C1,7,AAA,BBB,-0",
        "2008-06-01,0700,C1,007,AAA,BBB,0",
        "2001-01-01,0700,C1,8,AAA,BBB,0",
    )
    assert_rows(
        spark.read.parquet(f"{run.output}/table").select("flight_num"),
        [("7",), ("007",), ("8",)],
    )


def test_single_file_backfill_uses_multiple_batches_and_is_idempotent(
    spark, odd_data, output
):
    for _ in range(2):
        backfill(
            spark,
            ingest.stream_feed_health,
            [table_path(odd_data, "leg_messages")],
            output,
        )
    assert {path.name for path in Path(output, "checkpoint", "commits").glob("?")} == {
        "0",
        "1",
        "2",
    }
    hourly_rows = job_table(spark, output).read().collect()
    assert sum(row.messages for row in hourly_rows) == len(
        table_rows(odd_data, "leg_messages")
    )


def test_multi_file_backfill_does_not_copy_input(spark, tmp_path):
    run = Run(spark, tmp_path, traffic.stream_top_airports)
    for _ in range(4):
        run.publish("A,")
    backfill(
        spark, traffic.stream_top_airports, [str(run.topic)], run.output, batches=2
    )
    assert run.snapshot() == ["A 4"]
    assert {path.name for path in Path(run.output).iterdir()} == {
        "checkpoint",
        "table",
        "snapshot",
    }


@pytest.mark.parametrize("chosen", [None, 5])
def test_small_backfill_uses_configured_state_partitions(spark, tmp_path, chosen):
    run = Run(spark, tmp_path, traffic.stream_top_airports)
    run.publish("A,B")
    backfill(
        spark,
        traffic.stream_top_airports,
        [str(run.topic)],
        run.output,
        batches=1,
        state_partitions=chosen,
    )
    partitions = list(Path(run.output, "checkpoint", "state", "0").glob("[0-9]*"))
    assert len(partitions) == (
        chosen or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
