"""Backfill and replay of streaming jobs over stored data. Rows are passed to the job unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger import storage
from skyledger.scratch import scratch_folder
from skyledger.session import session_settings, estimate_task_count
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.versioned import job_table
from skyledger.sources.tables import table_path
from skyledger.streaming.runner import CATCH_UP

BATCHES = 3
MAX_BATCH_BYTES = 32 << 30

# Called as ``job(spark, *topics, output, trigger=..., **options)``.
StreamingJob = Callable[..., StreamingQuery]


def backfill(
    spark: SparkSession,
    job: StreamingJob,
    tables: Sequence[str],
    output: str,
    *,
    batches: int = BATCHES,
    state_partitions: int | None = None,
    **options,
) -> None:
    """Run ``job`` with the Parquet ``tables`` as its topics, in at least ``batches`` micro-batches, in any order.

    An interruption loses only the batch in progress. Each table is streamed in place unless it has too few files for
    that many batches, in which case it is first repartitioned into a copy under ``output`` that is reused on resume.
    A new checkpoint uses ``state_partitions`` partitions, defaulting to the session's shuffle partition count.
    """
    staging_paths = [storage.join(output, f"dealt-{i}") for i in range(len(tables))]
    topics = [
        _rate_limited_source(spark, table, path, batches)
        for table, path in zip(tables, staging_paths)
    ]
    with session_settings(
        spark,
        (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        ),
    ):
        job(spark, *topics, output, trigger=CATCH_UP, **options)


def _rate_limited_source(
    spark: SparkSession, table: str, staging_path: str, batches: int
) -> str:
    """Return a source address that streams ``table`` in at least ``batches`` micro-batches.

    The table's first column must be an id, as it is used as the repartitioning key.
    """
    df = spark.read.parquet(table)
    batch_bytes = min(storage.total_bytes(spark, table) // batches, MAX_BATCH_BYTES)
    if storage.input_file_count(df) >= max(batches, 2) and not storage.exists(
        spark, staging_path
    ):
        return f"{table}?maxBytesPerTrigger={batch_bytes}"
    files_per_batch = estimate_task_count(spark, batch_bytes)
    if not storage.is_finished(spark, staging_path):
        write_result_table(
            df.repartition(batches * files_per_batch, df.columns[0]), staging_path
        )
    return f"{staging_path}?maxFilesPerTrigger={files_per_batch}"


def backfilled_table(
    spark: SparkSession, job: StreamingJob, data_dir: str, *names: str, **options
) -> DataFrame:
    """Backfill ``job`` from the named tables in ``data_dir`` and return its output table."""
    output = scratch_folder(spark, "backfill")
    backfill(
        spark, job, [table_path(data_dir, name) for name in names], output, **options
    )
    return job_table(spark, output).read()


def replay_in_order(
    job: StreamingJob,
    table: DataFrame,
    order: Column,
    *,
    batches: int = BATCHES,
    **options,
) -> str:
    """Replay ``table`` through ``job`` in arrival order, given by the non-null numeric column ``order``.

    Rows are appended to a new topic folder in ``batches`` chunks. After each chunk, the job resumes from its
    checkpoint, processes the available data and stops, as it would under a scheduler. Returns the job's output folder.
    """
    spark = table.sparkSession
    output = scratch_folder(spark, "replay")
    topic = storage.join(output, "topic.parquet")
    for batch in _split_into_ranges(table, order, batches):
        batch.write.mode("append").parquet(topic)
        job(spark, topic, output, trigger=CATCH_UP, **options)
    return output


def _split_into_ranges(
    df: DataFrame, order: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` by ``order`` into ``num_ranges`` ranges of roughly equal size."""
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = (
        df.agg(F.percentile_approx(order, quantiles, 100)).first()[0]
        or [0] * num_ranges
    )[:-1]
    lower_filters = [F.lit(True), *(order > bound for bound in bounds)]
    upper_filters = [*(order <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
