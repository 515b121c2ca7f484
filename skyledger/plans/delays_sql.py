"""DuckDB reference SQL for the delay queries."""

from skyledger.plans.common_sql import (
    MONTH_START,
    WEEKDAY,
    counted,
    decoded,
    all_not_null,
    round_two_decimals,
)

_LINES = decoded("flight_lines")
_MESSAGES = decoded("delay_messages")

_REPORTS = {
    "carrier_arrival_delay": ("carrier", "arr_delay"),
    "weekday_arrival_delay": ("day_of_week", "arr_delay"),
    "origin_carrier_departure_delay": ("origin, carrier", "dep_delay"),
    "route_departure_delay": ("origin, dest", "dep_delay"),
    "route_arrival_delay": ("origin, dest", "arr_delay"),
    "route_carrier_arrival_delay": ("origin, dest, carrier", "arr_delay"),
}


def _grouped_delay_sql(source: str, keys: str, measure: str) -> str:
    return f"""(
SELECT {keys}, count(*) AS flights, {round_two_decimals(f"avg({measure})")} AS avg_delay
FROM {source} WHERE {all_not_null(f"{keys}, {measure}")} GROUP BY {keys})"""


def _mean_delay_sql(source: str, report: str) -> str:
    return f"SELECT * EXCLUDE (flights) FROM {_grouped_delay_sql(source, *_REPORTS[report])}"


def _ranking_sql(source: str, report: str) -> str:
    keys, measure = _REPORTS[report]
    partition_keys, _, ranked_key = keys.rpartition(", ")
    window = f"{'PARTITION BY ' + partition_keys if partition_keys else ''} ORDER BY avg_delay, {ranked_key}"
    return f"""
SELECT {keys}, (row_number() OVER ({window}))::INTEGER AS rank, flights, avg_delay
FROM {_grouped_delay_sql(source, keys, measure)}"""


def _top_ten_sql(source: str, report: str) -> str:
    return f"SELECT * FROM ({_ranking_sql(source, report)}) WHERE rank <= 10"


CARRIER_ARRIVAL_DELAY = _mean_delay_sql(_LINES, "carrier_arrival_delay")
ORIGIN_CARRIER_DEPARTURE_DELAY = _mean_delay_sql(
    _LINES, "origin_carrier_departure_delay"
)
ROUTE_DEPARTURE_DELAY = _mean_delay_sql(_LINES, "route_departure_delay")
ROUTE_ARRIVAL_DELAY = _mean_delay_sql(_LINES, "route_arrival_delay")
ROUTE_CARRIER_ARRIVAL_DELAY = _mean_delay_sql(_LINES, "route_carrier_arrival_delay")
WEEKDAY_ARRIVAL_DELAY = f"""
SELECT day_of_week, {WEEKDAY} AS weekday, avg_delay FROM ({_mean_delay_sql(_LINES, "weekday_arrival_delay")})"""

DELAY_TABLES_REFRESH = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, concat_ws(',', {keys.replace("day_of_week", WEEKDAY)}) AS group_key, flights, avg_delay
FROM {_grouped_delay_sql(_LINES, keys, measure)}"""
    for name, (keys, measure) in _REPORTS.items()
)

REJECTED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS query, count(*) - {counted(all_not_null(f'{keys}, {measure}'))} AS rejected FROM {_LINES}"
    for name, (keys, measure) in _REPORTS.items()
)

TOP_CARRIERS = _top_ten_sql("flights", "carrier_arrival_delay")
TOP_CARRIERS_PER_AIRPORT = _top_ten_sql("flights", "origin_carrier_departure_delay")
TOP_DESTINATIONS_PER_AIRPORT = _top_ten_sql("flights", "route_departure_delay")
TOP_CARRIERS_PER_ROUTE = _top_ten_sql("flights", "route_carrier_arrival_delay")

INCREMENTAL_ROUTE_DELAY = f"""
SELECT origin, dest, carrier, count(*) AS flights, {round_two_decimals("avg(arr_delay)")} AS avg_delay,
       date_trunc('month', max(loaded_on))::DATE AS last_delivery
FROM flights WHERE {all_not_null("origin, dest, carrier, arr_delay")} GROUP BY ALL"""

DELAY_ROLLUP = f"""
SELECT month_start, carrier, origin, count(*) AS flights, {round_two_decimals("avg(arr_delay)")} AS avg_delay
FROM (SELECT *, {MONTH_START} AS month_start FROM flights WHERE {all_not_null("flight_date, carrier, origin, arr_delay")})
GROUP BY CUBE (month_start, carrier, origin) HAVING count(*) > 0"""

ROLLING_ROUTE_DELAY = f"""
SELECT DISTINCT origin, dest, flight_date, count(*) OVER recent AS flights_28d,
       {round_two_decimals("avg(arr_delay) OVER recent")} AS avg_delay_28d,
       {round_two_decimals("avg(arr_delay) OVER so_far")} AS avg_delay_to_date
FROM flights WHERE {all_not_null("origin, dest, flight_date, arr_delay")}
WINDOW recent AS (PARTITION BY origin, dest ORDER BY flight_date RANGE INTERVAL 27 DAYS PRECEDING),
       so_far AS (PARTITION BY origin, dest ORDER BY flight_date RANGE UNBOUNDED PRECEDING)"""

CARRIER_DELAY_AGAINST_PEERS = f"""
WITH usable AS (SELECT * FROM flights WHERE arr_delay IS NOT NULL),
compared AS (
    SELECT own.flight_id, own.carrier, own.arr_delay, avg(peer.arr_delay) AS benchmark, min(peer.arr_delay) AS best
    FROM usable own JOIN usable peer USING (origin, dest, flight_date)
    WHERE own.carrier <> peer.carrier GROUP BY ALL)
SELECT carrier, count(*) AS flights, avg(arr_delay) AS own_delay, avg(benchmark) AS peer_delay,
       {counted("arr_delay < best")} AS wins
FROM compared GROUP BY carrier"""

_HOURLY = "(SELECT *, (crs_dep_time // 100)::INTEGER AS dep_hour FROM flights)"
DEPARTURE_HOUR_PROFILE = f"""
SELECT *, (row_number() OVER (PARTITION BY origin ORDER BY avg_delay, day_of_week, dep_hour))::INTEGER AS rank
FROM {_grouped_delay_sql(_HOURLY, "origin, day_of_week, dep_hour", "dep_delay")}"""

ROUTE_DELAY_PERCENTILES = f"""
SELECT origin, dest, flights, delays[(50 * flights + 99) // 100] AS p50, delays[(90 * flights + 99) // 100] AS p90,
       delays[(99 * flights + 99) // 100] AS p99, delays[flights] AS max_delay
FROM (SELECT origin, dest, count(*) AS flights, list(arr_delay ORDER BY arr_delay) AS delays
      FROM flights WHERE {all_not_null("origin, dest, arr_delay")} GROUP BY ALL)"""

AIRPORT_DISRUPTION_SPELLS = f"""
WITH usable AS (SELECT * FROM flights WHERE {all_not_null("origin, flight_date, dep_delay")}),
disrupted AS (SELECT origin, flight_date FROM usable GROUP BY ALL HAVING avg(dep_delay) >= 15),
starts AS (SELECT * FROM disrupted EXCEPT SELECT origin, flight_date + 1 FROM disrupted),
spell_days AS (
    SELECT d.origin, d.flight_date, max(s.flight_date) AS first_date
    FROM disrupted d JOIN starts s ON s.origin = d.origin AND s.flight_date <= d.flight_date GROUP BY ALL)
SELECT origin, first_date, max(flight_date) AS last_date, count(*) AS flights, {round_two_decimals("avg(dep_delay)")} AS avg_delay
FROM spell_days JOIN usable USING (origin, flight_date) GROUP BY ALL"""

STREAM_ORIGIN_CARRIER_DEPARTURE_DELAY = _mean_delay_sql(
    _MESSAGES, "origin_carrier_departure_delay"
)
STREAM_ROUTE_DEPARTURE_DELAY = _mean_delay_sql(_MESSAGES, "route_departure_delay")
STREAM_ROUTE_ARRIVAL_DELAY = _mean_delay_sql(_MESSAGES, "route_arrival_delay")
STREAM_ROUTE_CARRIER_ARRIVAL_DELAY = _mean_delay_sql(
    _MESSAGES, "route_carrier_arrival_delay"
)
STREAM_CARRIER_RANKING = _ranking_sql(_MESSAGES, "carrier_arrival_delay")
STREAM_TOP_CARRIERS_PER_AIRPORT = f"""
SELECT * EXCLUDE (flights) FROM ({_top_ten_sql(_MESSAGES, "origin_carrier_departure_delay")})"""

STREAM_WEEKDAY_ARRIVAL_DELAY = f"""
SELECT day_of_week, upper({WEEKDAY}) AS weekday, coalesce(avg_delay, 0) AS avg_delay
FROM (VALUES (1), (2), (3), (4), (5), (6), (7)) week(day_of_week)
LEFT JOIN ({_mean_delay_sql(_MESSAGES, "weekday_arrival_delay")}) USING (day_of_week)"""

STREAM_ROUTE_DELAY_WITH_HISTORY = f"""
SELECT origin, dest, carrier, {counted("NOT live")} AS history_flights, {counted("live")} AS live_flights,
       {round_two_decimals("avg(arr_delay)")} AS avg_delay
FROM (SELECT origin, dest, carrier, arr_delay, false AS live FROM {_LINES}
      UNION ALL SELECT origin, dest, carrier, arr_delay, true FROM {_MESSAGES})
WHERE {all_not_null("origin, dest, carrier, arr_delay")} GROUP BY ALL"""

STREAM_DAILY_AIRPORT_DELAY = f"""
SELECT origin, flight_date, count(*) AS departures, {counted("dep_delay IS NULL")} AS without_delay,
       {round_two_decimals("avg(dep_delay)")} AS avg_delay
FROM {_MESSAGES} WHERE {all_not_null("origin, flight_date")} GROUP BY ALL"""
