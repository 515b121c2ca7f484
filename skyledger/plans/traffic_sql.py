"""DuckDB reference SQL for the traffic queries."""

from skyledger.plans.common_sql import MONTH_START, decoded, round_two_decimals


def _traffic_sql(source: str) -> str:
    return f"""
SELECT airport, count(*) AS flights
FROM (SELECT origin AS airport FROM {source} UNION ALL SELECT dest FROM {source})
WHERE airport IS NOT NULL GROUP BY airport"""


def _ranking_sql(source: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY flights DESC, airport))::INTEGER AS rank, airport, flights
FROM ({_traffic_sql(source)})"""


AIRPORT_TRAFFIC = _traffic_sql(decoded("flight_lines"))
ROUTE_EXTRACT_TRAFFIC = _traffic_sql(decoded("route_lines"))
AIRPORT_POPULARITY = _ranking_sql("flights")
TOP_AIRPORTS = f"SELECT * FROM ({AIRPORT_POPULARITY}) WHERE rank <= 10"
STREAM_TOP_AIRPORTS = (
    f"SELECT * FROM ({_ranking_sql(decoded('route_messages'))}) WHERE rank <= 10"
)

MONTHLY_AIRPORT_RANKS = f"""
WITH visits AS (SELECT flight_date, origin AS airport FROM flights UNION ALL SELECT flight_date, dest FROM flights),
monthly AS (
    SELECT {MONTH_START} AS month_start, airport, count(*) AS flights
    FROM visits WHERE flight_date IS NOT NULL AND airport IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY flights DESC, airport))::INTEGER AS rank
    FROM monthly)
SELECT r.*, p.flights AS previous_flights, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.airport = r.airport AND p.month_start + INTERVAL 1 MONTH = r.month_start"""

AIRPORT_SCORECARD = f"""
WITH outbound AS (
    SELECT origin AS airport, count(*) AS departures, count(DISTINCT dest) AS destinations,
           count(DISTINCT carrier) AS carriers, {round_two_decimals("avg(dep_delay)")} AS avg_dep_delay
    FROM flights WHERE origin IS NOT NULL GROUP BY origin),
inbound AS (
    SELECT dest AS airport, count(*) AS arrivals, {round_two_decimals("avg(arr_delay)")} AS avg_arr_delay
    FROM flights WHERE dest IS NOT NULL GROUP BY dest)
SELECT airport, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(destinations, 0) AS destinations, coalesce(carriers, 0) AS carriers, avg_dep_delay, avg_arr_delay
FROM outbound FULL JOIN inbound USING (airport)"""
