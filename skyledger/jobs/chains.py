"""Multi-stage pipelines that process archives end to end.

When rerun with the same output folder, a pipeline resumes after its last completed stage.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import storage
from skyledger.jobs.archives import (
    filter_accepted_records,
    archive_leg_publish,
    store_extract,
)
from skyledger.jobs.trips import find_itineraries, store_best_legs
from skyledger.operators.cleaning import extract_legs
from skyledger.schema import LEG_LAYOUT
from skyledger.sinks.tables import write_result_table
from skyledger.sinks.versioned import job_table
from skyledger.sources.archives import UnpackResult, read_archives, unpack_archives
from skyledger.streaming.legs import stream_best_legs
from skyledger.streaming.replay import BATCHES, backfill
from skyledger.streaming.runner import CATCH_UP

log = logging.getLogger(__name__)


class _StageTracker:
    """Tracks completed stages and the run's arguments using marker files in ``<output>/_stages``."""

    def __init__(
        self, spark: SparkSession, output: str, **arguments: str | bool | None
    ):
        self._spark = spark
        self._folder = storage.join(output, "_stages")
        self._arguments = arguments

    def run(self, name: str, stage: Callable[[], object]) -> None:
        marker = storage.join(self._folder, f"{name}.json")
        if not storage.exists(self._spark, marker):
            stage()
            storage.commit_json(self._spark, marker, self._arguments)
        elif (
            previous_arguments := storage.read_json(self._spark, marker)
        ) != self._arguments:
            raise ValueError(
                f"{self._folder} belongs to a run with {previous_arguments}; use a new output folder"
            )
        else:
            log.info("Stage %s has already finished", name)


def archive_to_itineraries(
    spark: SparkSession,
    root: str,
    year: str,
    requests: str,
    output: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Answer trip requests from one year's archives, writing ``legs``, ``best_legs`` and ``answers`` in stages."""
    tracker = _StageTracker(
        spark, output, root=root, year=str(year), requests=requests, strict=strict
    )
    unpacked_path = storage.join(output, "unpacked")
    best_legs_path = storage.join(output, "best_legs")

    def unpack() -> None:
        unpacked = write_result_table(
            unpack_archives(read_archives(spark, root, [year]), LEG_LAYOUT),
            unpacked_path,
        )
        filter_accepted_records(UnpackResult(unpacked), output, strict)

    tracker.run("unpack", unpack)
    legs = extract_legs(UnpackResult(spark.read.parquet(unpacked_path)).records)
    tracker.run("extract", lambda: store_extract(legs, output, "legs", LEG_LAYOUT))
    tracker.run("best_legs", lambda: store_best_legs(legs, best_legs_path))
    tracker.run(
        "answers", lambda: find_itineraries(spark, best_legs_path, requests, output)
    )
    return spark.read.parquet(storage.join(output, "answers"))


def archive_to_live_best_legs(
    spark: SparkSession,
    root: str,
    year: str,
    output: str,
    *,
    topic: str | None = None,
    batches: int = BATCHES,
    strict: bool = False,
) -> DataFrame:
    """Publish one year's archives as leg messages, and stream them into the best-leg table ``<output>/table``.

    Without a ``topic``, the messages are written to ``<output>/topic`` and read in at least ``batches``
    micro-batches, so an interruption loses only the batch in progress.
    """
    folder = storage.join(output, "topic")
    tracker = _StageTracker(
        spark, output, root=root, year=str(year), topic=topic, strict=strict
    )
    tracker.run(
        "publish",
        lambda: archive_leg_publish(
            spark, root, year, topic or folder, output, strict=strict
        ),
    )
    if topic:
        stream_best_legs(spark, topic, output, trigger=CATCH_UP, snapshot=False)
    else:
        backfill(
            spark, stream_best_legs, [folder], output, batches=batches, snapshot=False
        )
    return job_table(spark, output).read()
