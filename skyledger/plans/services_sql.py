"""DuckDB reference SQL for the monthly carrier performance and route change queries."""

from skyledger.plans.common_sql import MONTH_START, counted, all_not_null

CARRIER_ON_TIME_PERFORMANCE = f"""
SELECT carrier, {MONTH_START} AS month_start, count(*) AS flights, {counted("arr_delay < 15")} AS on_time,
       {counted("arr_delay >= 15")} AS late, {counted("arr_delay IS NULL")} AS not_arrived,
       avg(coalesce(arr_delay < 15, false)::INTEGER) AS on_time_share
FROM flights WHERE {all_not_null("carrier, flight_date")} GROUP BY ALL"""

_SERVICE_KEY = "carrier, flight_num, origin, dest"
SERVICE_RELIABILITY = f"""
WITH RECURSIVE months AS (
    SELECT {_SERVICE_KEY}, {MONTH_START} AS month_start, count(*) AS flights,
           {counted("arr_delay IS NULL OR arr_delay > 30")} AS failed
    FROM flights WHERE {all_not_null(f"{_SERVICE_KEY}, flight_date")} GROUP BY ALL),
chronic AS (SELECT * FROM months WHERE flights >= 10 AND failed * 2 > flights),
runs AS (
    SELECT {_SERVICE_KEY}, month_start, 1 AS length FROM chronic
    UNION
    SELECT {_SERVICE_KEY}, c.month_start, length + 1 FROM runs r JOIN chronic c USING ({_SERVICE_KEY})
    WHERE c.month_start = r.month_start + INTERVAL 1 MONTH)
SELECT months.*, coalesce(max(length), 0) AS chronic_months
FROM months LEFT JOIN runs USING ({_SERVICE_KEY}, month_start) GROUP BY ALL"""

_SAME_ROUTE = "SELECT 1 FROM months o WHERE (o.carrier, o.origin, o.dest) = (m.carrier, m.origin, m.dest)"
ROUTE_SERVICE_CHANGES = f"""
WITH months AS (
    SELECT carrier, origin, dest, {MONTH_START} AS month_start, count(*) AS flights
    FROM flights WHERE {all_not_null("carrier, origin, dest, flight_date")} GROUP BY ALL)
SELECT carrier, origin, dest, month_start,
       if(EXISTS ({_SAME_ROUTE} AND o.month_start < m.month_start), 'resumed', 'opened') AS change, flights,
       flights >= 4 AS regular
FROM months m
WHERE month_start > (SELECT min({MONTH_START}) FROM flights)
  AND NOT EXISTS ({_SAME_ROUTE} AND o.month_start = m.month_start - INTERVAL 1 MONTH)
UNION ALL
SELECT carrier, origin, dest, (month_start + INTERVAL 1 MONTH)::DATE, 'dropped', flights, flights >= 4
FROM months m
WHERE month_start < (SELECT max({MONTH_START}) FROM flights)
  AND NOT EXISTS ({_SAME_ROUTE} AND o.month_start = m.month_start + INTERVAL 1 MONTH)"""
