"""URI-style addresses for topics and tables, so that a job can switch storage backends without code changes.

=============================================  =====================================================
``/data/legs`` or ``s3a://bucket/legs``        a folder of Parquet files
``/data/legs?format=text``                     a folder in another Spark file format
``kafka://host1:9092,host2:9092/legs``         a Kafka topic (needs the ``spark-sql-kafka`` package)
``cassandra://keyspace/table``                 a Cassandra table (needs the Spark Cassandra connector)
=============================================  =====================================================

Any other query parameter is passed to the connector as an option, e.g. ``?maxOffsetsPerTrigger=1000000``.
"""

from dataclasses import dataclass
from urllib.parse import parse_qsl

KAFKA = "kafka"
CASSANDRA = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class Address:
    """A parsed address: the Spark format and options, plus the folder or Kafka topic, if any."""

    format: str
    options: dict[str, str]
    folder: str | None = None
    topic: str | None = None

    @classmethod
    def parse(cls, address: str) -> "Address":
        location, _, query = address.partition("?")
        options = dict(parse_qsl(query, strict_parsing=bool(query)))
        scheme, _, rest = location.partition("://")
        if scheme not in ("kafka", "cassandra") or not rest:
            return cls(options.pop("format", "parquet"), options, folder=location)
        authority, _, name = rest.partition("/")
        if not authority or not name:
            raise ValueError(
                f"Expected kafka://brokers/topic or cassandra://keyspace/table, got {address!r}"
            )
        if scheme == "kafka":
            return cls(
                KAFKA, {"kafka.bootstrap.servers": authority, **options}, topic=name
            )
        return cls(CASSANDRA, {"keyspace": authority, "table": name, **options})
