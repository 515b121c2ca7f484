"""DuckDB reference SQL for the leg and trip queries. These enumerate all candidate trips and then filter them."""

from skyledger.plans.common_sql import (
    LEG_FIELDS,
    counted,
    decoded,
    all_not_null,
    round_two_decimals,
)

_LEG_KEY = "slot, flight_date, origin, dest"
_COLUMNS = f"{_LEG_KEY}, crs_dep_time, carrier, flight_num, arr_delay"
_PREFERENCE_ORDER = "arr_delay, crs_dep_time, carrier, flight_num"
_DETAIL_COLUMNS = ("carrier", "flight_num", "crs_dep_time", "arr_delay")
_TRIP_KEY = "origin, stopover, dest, flight_date"


def _valid_legs_sql(table: str) -> str:
    return f"(SELECT *, if(crs_dep_time <= 1200, 'B', 'A') AS slot FROM {decoded(table)} WHERE {all_not_null(LEG_FIELDS)})"


def _best_legs_sql(table: str) -> str:
    return f"""
SELECT {_COLUMNS} FROM {_valid_legs_sql(table)} QUALIFY row_number() OVER (PARTITION BY {_LEG_KEY} ORDER BY {_PREFERENCE_ORDER}) = 1"""


def _leg_details_sql(alias: str) -> str:
    return ", ".join(f"{alias}.{name} AS {alias}_{name}" for name in _DETAIL_COLUMNS)


def _two_leg_trips_sql(table: str) -> str:
    return f"""
WITH best AS ({_best_legs_sql(table)})
SELECT leg1.origin, leg1.dest AS stopover, leg2.dest, leg1.flight_date, leg2.flight_date AS second_date,
       leg1.arr_delay + leg2.arr_delay AS total_delay, {_leg_details_sql("leg1")}, {_leg_details_sql("leg2")}
FROM best leg1 JOIN best leg2 ON leg2.origin = leg1.dest AND leg2.flight_date = leg1.flight_date + 2
WHERE leg1.slot = 'B' AND leg2.slot = 'A'"""


def _requested_itineraries_sql(table: str) -> str:
    return f"""
SELECT r.*, r.flight_date + 2 AS second_date, t.total_delay IS NOT NULL AS found, t.* EXCLUDE ({_TRIP_KEY}, second_date)
FROM trip_requests r LEFT JOIN ({_two_leg_trips_sql(table)}) t USING ({_TRIP_KEY})"""


def _leg_report_sql(leg: str, origin_col: str, dest_col: str, date_col: str) -> str:
    return f"""
    '  Origin: ' || {origin_col}, '  Destination: ' || {dest_col},
    '  Airline/Flight No: ' || {leg}_carrier || ' ' || {leg}_flight_num,
    '  Sched Depart: ' || printf('%04d', {leg}_crs_dep_time) || ' ' || {date_col}, '  Arrival Delay: ' || {leg}_arr_delay"""


BEST_LEGS = _best_legs_sql("leg_lines")
STREAM_BEST_LEGS = _best_legs_sql("leg_messages")
TWO_LEG_ITINERARIES = _two_leg_trips_sql("leg_lines")
FIND_ITINERARIES = _requested_itineraries_sql("leg_lines")
LIVE_ITINERARIES = _requested_itineraries_sql("leg_messages")

STREAM_TRIP_WATCH = f"""
SELECT request_id, found, total_delay, leg1_carrier, leg1_flight_num, leg2_carrier, leg2_flight_num
FROM ({LIVE_ITINERARIES})"""

BACKUP_LEGS = f"""
SELECT *, (row_number() OVER preferred)::INTEGER AS rank, arr_delay - min(arr_delay) OVER preferred AS extra_delay
FROM (SELECT DISTINCT {_COLUMNS} FROM {_valid_legs_sql("leg_lines")})
WINDOW preferred AS (PARTITION BY {_LEG_KEY} ORDER BY {_PREFERENCE_ORDER}) QUALIFY rank <= 3"""

INCREMENTAL_BEST_LEGS = f"""
SELECT {_COLUMNS}, min(split_part(source_file, '/', 1)) AS delivery
FROM ({BEST_LEGS}) JOIN {_valid_legs_sql("leg_lines")} USING ({_COLUMNS}) GROUP BY ALL"""

BEST_LEGS_RECONCILIATION = f"""
SELECT {_LEG_KEY},
       CASE WHEN stream.carrier IS NULL THEN 'batch_only' WHEN batch.carrier IS NULL THEN 'stream_only'
            ELSE 'different' END AS status,
       {_leg_details_sql("batch")}, {_leg_details_sql("stream")}
FROM ({BEST_LEGS}) batch FULL JOIN ({STREAM_BEST_LEGS}) stream USING ({_LEG_KEY})
WHERE {" OR ".join(f"batch.{name} IS DISTINCT FROM stream.{name}" for name in _DETAIL_COLUMNS)}"""

LOOKUP_LEGS = (
    f"SELECT {_COLUMNS} FROM leg_lookups JOIN ({BEST_LEGS}) USING ({_LEG_KEY})"
)

STREAM_BEST_LEG_CHANGES = f"""
SELECT message_id, {_LEG_KEY}, carrier, flight_num, arr_delay, min(arr_delay) OVER earlier AS previous_delay
FROM {_valid_legs_sql("leg_messages")}
WINDOW earlier AS (PARTITION BY {_LEG_KEY} ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_delay IS NULL OR arr_delay < previous_delay"""

ITINERARY_REPORT = f"""
SELECT request_id, if(found, concat_ws(chr(10),
    origin || '->' || stopover || '->' || dest || ',' || flight_date, 'Total arrival delay: ' || total_delay,
    'First leg:', {_leg_report_sql("leg1", "origin", "stopover", "flight_date")},
    'Second leg:', {_leg_report_sql("leg2", "stopover", "dest", "second_date")}), 'No results') AS report
FROM ({FIND_ITINERARIES})"""

STOPOVER_TRIP_SUMMARY = f"""
SELECT stopover, flight_date, count(*) AS trips, {counted("total_delay <= 0")} AS on_time_trips,
       min(total_delay) AS best_total, {round_two_decimals("avg(total_delay)")} AS avg_total
FROM ({TWO_LEG_ITINERARIES}) GROUP BY ALL"""

BEST_STOPOVER = f"""
SELECT request_id, count(total_delay) AS stopovers,
       first(t.stopover ORDER BY total_delay, t.stopover) AS best_stopover, min(total_delay) AS total_delay
FROM trip_requests LEFT JOIN ({TWO_LEG_ITINERARIES}) t USING (origin, dest, flight_date) GROUP BY request_id"""

STOPOVER_CLOSURE_IMPACT = f"""
WITH without_best AS (
    SELECT request_id, best_stopover, min(t.total_delay - b.total_delay) AS extra
    FROM trip_requests r JOIN ({BEST_STOPOVER}) b USING (request_id) LEFT JOIN ({TWO_LEG_ITINERARIES}) t
      ON t.origin = r.origin AND t.dest = r.dest AND t.flight_date = r.flight_date AND t.stopover <> best_stopover
    WHERE stopovers > 0 GROUP BY ALL)
SELECT best_stopover AS stopover, count(*) AS requests, {counted("extra IS NULL")} AS stranded,
       {round_two_decimals("avg(extra)")} AS avg_extra_delay
FROM without_best GROUP BY ALL"""

FLEXIBLE_DATE_ITINERARIES = f"""
SELECT request_id, count(total_delay)::INTEGER AS dates_possible,
       first(t.flight_date ORDER BY total_delay, abs(t.flight_date - r.flight_date), t.flight_date) AS best_date,
       min(total_delay) AS total_delay
FROM trip_requests r LEFT JOIN ({TWO_LEG_ITINERARIES}) t
  ON t.origin = r.origin AND t.stopover = r.stopover AND t.dest = r.dest
 AND t.flight_date BETWEEN r.flight_date - 3 AND r.flight_date + 3
GROUP BY request_id"""

NEXT_AVAILABLE_ITINERARIES = f"""
WITH best AS ({BEST_LEGS}),
earliest AS (
    SELECT request_id, leg2.flight_date AS second_date, leg1.arr_delay + leg2.arr_delay AS total_delay
    FROM trip_requests r
    JOIN best leg1 ON leg1.slot = 'B' AND leg1.origin = r.origin AND leg1.dest = r.stopover
                  AND leg1.flight_date = r.flight_date
    JOIN best leg2 ON leg2.slot = 'A' AND leg2.origin = r.stopover AND leg2.dest = r.dest
                  AND leg2.flight_date >= r.flight_date + 2
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY leg2.flight_date) = 1)
SELECT request_id, second_date IS NOT NULL AS found, second_date, total_delay
FROM trip_requests LEFT JOIN earliest USING (request_id)"""

MULTI_LEG_TRIPS = f"""
WITH RECURSIVE best AS MATERIALIZED ({BEST_LEGS}),
chains AS (
    SELECT origin, dest, flight_date, 1 AS legs, arr_delay AS total_delay FROM best WHERE slot = 'B'
    UNION ALL
    SELECT c.origin, b.dest, c.flight_date, c.legs + 1, min(c.total_delay + b.arr_delay)
    FROM chains c JOIN best b
      ON b.origin = c.dest AND b.flight_date = c.flight_date + 2 * c.legs AND b.slot = ['A', 'B', 'A'][c.legs]
    GROUP BY ALL)
SELECT request_id, legs, total_delay FROM trip_requests JOIN chains USING (origin, dest, flight_date) WHERE legs > 1"""

TRIP_RELIABILITY = f"""
SELECT origin, stopover, dest, requests, count(total_delay) AS days_possible,
       {round_two_decimals("avg(total_delay)")} AS avg_total, max(total_delay) AS worst_total
FROM (SELECT origin, stopover, dest, count(*) AS requests
      FROM trip_requests WHERE {all_not_null("origin, stopover, dest")} GROUP BY ALL)
LEFT JOIN ({TWO_LEG_ITINERARIES}) USING (origin, stopover, dest) GROUP BY ALL"""

UNMET_TRIP_DEMAND = f"""
WITH flown AS (SELECT DISTINCT {_LEG_KEY}, true AS met FROM {_valid_legs_sql("leg_lines")}),
routes AS (SELECT DISTINCT origin, dest, slot, true AS served FROM flown),
usable AS (SELECT * FROM trip_requests WHERE {all_not_null(_TRIP_KEY)}),
needs AS (
    SELECT 'B' AS slot, flight_date, origin, stopover AS dest FROM usable
    UNION ALL SELECT 'A', flight_date + 2, stopover, dest FROM usable)
SELECT origin, dest, slot, count(*) AS needed, {counted("met IS NULL")} AS unmet,
       count(DISTINCT flight_date) FILTER (WHERE met IS NULL) AS unmet_dates, count(served) > 0 AS ever_flown
FROM needs LEFT JOIN flown USING ({_LEG_KEY}) LEFT JOIN routes USING (origin, dest, slot)
GROUP BY origin, dest, slot HAVING unmet > 0"""
