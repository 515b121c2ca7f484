"""Tests for reading, decoding, writing and publishing text feeds."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger.address import CASSANDRA, KAFKA, Address
from skyledger.jobs.feeds import decode_flight_lines, export_flight_feeds
from skyledger.schema import DELAY_LAYOUT, LEG_LAYOUT, ROUTE_LAYOUT, WIDE_LAYOUT
from skyledger.sinks.tables import mirror_rows, write_result_table
from skyledger.sinks.text import write_extract, write_keyed_text
from skyledger.sinks.topics import publish_flights
from skyledger.sources.lines import read_flights
from skyledger.sources.topics import read_flight_stream
from tests.helpers import (
    assert_rows,
    day,
    decoded,
    flight_table,
    read_text_lines,
    write_file,
)

FLIGHT = {
    "flight_date": day("2008-03-03"),
    "day_of_week": 1,
    "crs_dep_time": 45,
    "carrier": "NA",
    "flight_num": "007",
    "origin": " aaa",
    "dest": "ＢＢＢ",
    "dep_delay": -14.0,
    "arr_delay": 0.125,
}

# Synthetic test data; the bad lines are intentionally malformed.
VALID_LINES = ["2008-03-03,1,0700,X1,C1,AAA,BBB,-1.00,4.00", ",,,,,,,,"]
BAD_LINES = {
    "2008-02-30,8,7:05,X1,C1,AAA,BBB,NaN,4.00": "invalid_value",
    "2008-03-03,1,0700,C1,AAA,BBB,-1.00,4.00": "wrong_field_count",
    "2008-03-03,1,0700,X1,C1,AAA,BBB,-1.00,4.00,": "wrong_field_count",
    "": "wrong_field_count",
}


@pytest.fixture
def flights(spark):
    return flight_table(spark, [FLIGHT, FLIGHT, {}, {"dest": "CCC"}]).withColumn(
        "carrier_alt", F.col("carrier")
    )


def test_wrong_field_count_decodes_to_all_nulls(spark):
    # Synthetic test data.
    routes = decoded(
        spark,
        ROUTE_LAYOUT,
        ["A,B", "A,", ",B", "A", "A,B,C", "A;B", '"A,B",C', "", None],
    )
    assert_rows(routes, [("A", "B"), ("A", None), (None, "B"), *[(None, None)] * 6])


@pytest.mark.parametrize(
    "layout", [ROUTE_LAYOUT, LEG_LAYOUT, DELAY_LAYOUT, WIDE_LAYOUT], ids=len
)
def test_extract_overwrites_previous_output_and_round_trips(
    spark, flights, output, layout
):
    write_extract(flights.limit(1), output, layout)
    write_extract(flights, output, layout)
    assert_rows(read_flights(spark, output, layout), flights.select(*layout))


@pytest.mark.parametrize("options", ["", "?format=text"])
def test_published_flights_round_trip_through_stream(spark, flights, tmp_path, options):
    topic, received = f"{tmp_path}/topic{options}", []
    for _ in range(2):
        publish_flights(flights, topic, LEG_LAYOUT)
    stream = (
        read_flight_stream(spark, topic, LEG_LAYOUT)
        .select("message_id", *LEG_LAYOUT)
        .writeStream
    )
    stream = stream.foreachBatch(
        lambda batch, _: received.extend(batch.collect())
    ).trigger(availableNow=True)
    stream.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert_rows(
        [row[1:] for row in received], flights.select(*LEG_LAYOUT).collect() * 2
    )
    assert len({row.message_id for row in received}) == (
        1 if options else len(received)
    )


def test_publish_raises_on_delivery_failure(flights, tmp_path):
    write_file(tmp_path / "file", b"")
    with pytest.raises(Exception, match="ParentNotDirectoryException"):
        publish_flights(flights, str(tmp_path / "file" / "topic"), LEG_LAYOUT)


def test_kafka_sink_writes_unkeyed_messages_with_acks_all(flights):
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        publish_flights(flights, "kafka://broker:9092/legs", LEG_LAYOUT)
    writer, _, connector = mock_save.call_args.args
    assert (connector, writer._df.dtypes) == ("kafka", [("value", "string")])
    options = {
        "topic": "legs",
        "kafka.acks": "all",
        "kafka.bootstrap.servers": "broker:9092",
    }
    assert mock_save.call_args.kwargs == {"mode": "append", **options}


def test_kafka_source_reads_from_earliest_offset_with_unique_ids_across_partitions(
    spark,
):
    records = [
        (b"A,B", partition, offset, None) for offset in (0, 1) for partition in (0, 1)
    ]
    kafka_df = spark.createDataFrame(
        records, "value binary, partition int, offset bigint, timestamp timestamp"
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        routes = read_flight_stream(spark, "kafka://broker:9092/routes", ROUTE_LAYOUT)
    assert (
        mock_load.call_args.kwargs.items()
        >= {"subscribe": "routes", "startingOffsets": "earliest"}.items()
    )
    assert len({row.message_id for row in routes.filter("dest = 'B'").collect()}) == 4


def test_keyed_text_is_sorted_by_key_across_part_files(spark, as_if_large, output):
    df = spark.range(200).withColumns(
        {"key": F.format_string("K%03d", F.col("id") * 37 % 200), "to": F.lit("x")}
    )
    write_keyed_text(df, output, ["key", "to"], F.lit(1))
    assert read_text_lines(output) == [f"K{i:03d},x\t1" for i in range(200)]


def test_directory_with_unrelated_files_is_not_overwritten(flights, tmp_path):
    write_file(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_extract(flights, str(tmp_path), ROUTE_LAYOUT)
    assert (tmp_path / "notes.txt").exists()


def test_failed_overwrite_preserves_previous_output(spark, tmp_path, output):
    write_result_table(spark.range(2), output)
    with pytest.raises(Exception, match="halfway"):
        write_result_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('halfway')) AS id"),
            output,
        )
    assert_rows(spark.read.parquet(output), [(0,), (1,)])
    assert_rows(write_result_table(spark.range(5, 6), output), [(5,)])
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_overwrite_backs_up_output_from_another_run(spark, tmp_path, output):
    spark.range(2).write.parquet(output)
    assert_rows(write_result_table(spark.range(5, 6), output), [(5,)])
    assert_rows(
        spark.read.parquet(*map(str, tmp_path.glob("_replaced-output-*/part-*"))),
        [(0,), (1,)],
    )


def test_mirror_selects_and_renames_columns(spark, output):
    means = spark.createDataFrame(
        [("AAA", "C1", 3, 1.5)],
        "origin string, carrier string, flights int, mean double",
    )
    mirror_rows(means, f"{output}?columns=origin:airport,carrier,mean:delay")
    assert spark.read.parquet(output).first().asDict() == {
        "airport": "AAA",
        "carrier": "C1",
        "delay": 1.5,
    }


def test_unserializable_flight_raises_unless_quarantined(spark, tmp_path, output):
    flights = flight_table(spark, [{"origin": "A,1"}, {"dest": "B"}])
    quarantine = str(tmp_path / "quarantine")
    with pytest.raises(Exception, match="no quarantine"):
        publish_flights(flights, output, ROUTE_LAYOUT)
    assert (
        publish_flights(flights, output, ROUTE_LAYOUT, quarantine)
        == spark.read.parquet(quarantine).count()
        == 1
    )
    assert_rows(spark.read.parquet(output).select("payload"), [(",B",)])


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path, output):
    write_file(tmp_path / "in" / "2008-03" / "a b+c.csv", [*VALID_LINES, *BAD_LINES])
    decoded_df = decode_flight_lines(spark, str(tmp_path / "in"), output)
    assert sorted(row.status for row in decoded_df.collect()) == sorted(
        ["ok", "ok", *BAD_LINES.values()]
    )
    assert_rows(
        decoded_df.filter("status = 'invalid_value'").select(*WIDE_LAYOUT),
        [(None, None, None, "X1", "C1", "AAA", "BBB", None, 4.0)],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows(
        quarantine_df,
        [("2008-03/a b+c.csv", status, line) for line, status in BAD_LINES.items()],
    )


def test_strict_decoding_fails_only_on_malformed_lines(spark, tmp_path, output):
    valid_path = write_file(tmp_path / "sound" / "a.csv", VALID_LINES)
    assert decode_flight_lines(spark, valid_path, output, strict=True).count() == 2
    with pytest.raises(Exception, match="Malformed line"):
        decode_flight_lines(
            spark,
            write_file(tmp_path / "bad" / "a.csv", BAD_LINES),
            output,
            strict=True,
        )
    assert spark.read.parquet(f"{output}/table").count() == 2


def test_export_writes_three_feeds_and_quarantines_unserializable_rows(
    spark, tmp_path, output
):
    flights_path = str(tmp_path / "flights")
    flight_table(
        spark, [FLIGHT, {}, {"carrier": "C,1"}, {"origin": "A\rA"}, {"dest": "B\n"}]
    ).write.parquet(flights_path)
    export_flight_feeds(spark, flights_path, output)
    assert sorted(read_text_lines(output, "extract")) == [
        ",,,,,,,,",
        "2008-03-03,1,0045,,NA, aaa,ＢＢＢ,-14.00,0.13",
    ]
    delay_payloads = spark.read.parquet(f"{output}/delay_topic").select("payload")
    assert_rows(
        delay_payloads,
        [(",,,,,,,",), ("2008-03-03,1,0045,NA, aaa,ＢＢＢ,-14.00,0.13",)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/route_topic").select("payload"),
        [(",",), (" aaa,ＢＢＢ",)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select("flight_id"),
        [(2,), (3,), (4,)],
    )


@pytest.mark.parametrize(
    ("text", "address"),
    [
        ("s3a://bucket/legs", Address("parquet", {}, folder="s3a://bucket/legs")),
        (
            "/legs?format=text&maxFilesPerTrigger=2",
            Address("text", {"maxFilesPerTrigger": "2"}, folder="/legs"),
        ),
        (
            "kafka://a:9092,b:9092/legs",
            Address(KAFKA, {"kafka.bootstrap.servers": "a:9092,b:9092"}, topic="legs"),
        ),
        (
            "cassandra://flights/legs?ttl=60",
            Address(CASSANDRA, {"keyspace": "flights", "table": "legs", "ttl": "60"}),
        ),
    ],
)
def test_parses_addresses(text, address):
    assert Address.parse(text) == address


def test_kafka_address_requires_topic():
    with pytest.raises(ValueError, match="kafka://brokers/topic"):
        Address.parse("kafka://broker:9092")
