"""DuckDB reference SQL for the feed queries."""

from skyledger.plans.common_sql import (
    LEG_FIELDS,
    TEXT_FIELDS,
    counted,
    decoded,
    fields,
    all_not_null,
)


def _status_sql(table: str) -> str:
    any_invalid = " OR ".join(
        f"(parts[{pos}] <> '' AND {field} IS NULL)"
        for pos, field in enumerate(fields(table), 1)
    )
    return f"CASE WHEN parts IS NULL THEN 'wrong_field_count' WHEN {any_invalid} THEN 'invalid_value' ELSE 'ok' END"


DECODE_FLIGHT_LINES = f"""
SELECT source_file, {_status_sql("flight_lines")} AS status, {", ".join(fields("flight_lines"))}
FROM {decoded("flight_lines")}"""

INPUT_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS input_table, '{field}' AS field_name, {counted("parts IS NULL")} AS wrong_field_count,
       {counted(f"parts[{pos}] = ''")} AS empty_values,
       {counted(f"parts[{pos}] <> '' AND {field} IS NULL")} AS invalid_values, count({field}) AS valid_values
FROM {decoded(table)}"""
    for table in TEXT_FIELDS
    for pos, field in enumerate(fields(table), 1)
)

TOPIC_OUTAGES = " UNION ALL ".join(
    f"""(
WITH hours AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(published_at))) AS utc, count(*) AS burst
    FROM {topic} GROUP BY utc),
starts AS (SELECT utc + INTERVAL 1 HOUR AS start FROM hours)
SELECT '{topic}' AS topic, start::DATE AS start_date, hour(start)::INTEGER AS start_hour,
       date_diff('hour', start, utc) AS silent_hours, burst
FROM starts ASOF JOIN hours ON start <= utc WHERE silent_hours >= 8)"""
    for topic in ("delay_messages", "leg_messages", "route_messages")
)

EXPORT_FLIGHT_FEEDS = r"""
SELECT flight_id, concat(schedule, ',,', service) AS wide_line, concat(schedule, ',', service) AS delay_payload,
       concat(origin, ',', dest) AS route_payload
FROM (SELECT *, concat(flight_date, ',', day_of_week, ',', printf('%04d', crs_dep_time)) AS schedule,
             concat(carrier, ',', origin, ',', dest, ',', dep_delay::DECIMAL(38, 2), ',', arr_delay::DECIMAL(38, 2))
                 AS service
      FROM flights WHERE NOT regexp_matches(concat(carrier, origin, dest), '[,\r\n]'))"""

_FLIGHT_KEY = "flight_date, crs_dep_time, carrier, flight_num, origin, dest"
FLIGHT_CORRECTIONS_UPSERT = f"""
SELECT {_FLIGHT_KEY}, flight_id, dep_delay, arr_delay, count(*) OVER (PARTITION BY {_FLIGHT_KEY}) AS versions
FROM flights WHERE {all_not_null(_FLIGHT_KEY)}
QUALIFY row_number() OVER (PARTITION BY {_FLIGHT_KEY} ORDER BY loaded_on DESC, flight_id DESC) = 1"""

STREAM_FLIGHT_INGEST = f"""
SELECT message_id, {", ".join(fields("delay_messages"))}
FROM {decoded("delay_messages")} WHERE {_status_sql("delay_messages")} = 'ok'"""

STREAM_DISTINCT_LEGS = f"SELECT DISTINCT {LEG_FIELDS} FROM {decoded('leg_messages')} WHERE {all_not_null(LEG_FIELDS)}"

STREAM_FEED_HEALTH = f"""
SELECT utc::DATE AS publish_date, hour(utc)::INTEGER AS publish_hour, count(*) AS messages,
       count(*) - {counted(all_not_null(LEG_FIELDS))} AS incomplete, {counted("flight_date < utc::DATE - 2")} AS late,
       min(flight_date) AS oldest_flight_date
FROM (SELECT *, make_timestamp(epoch_us(published_at)) AS utc FROM {decoded("leg_messages")}) GROUP BY ALL"""
