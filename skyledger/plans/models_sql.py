"""DuckDB reference SQL for the least-squares regression queries."""

from skyledger.plans.common_sql import all_not_null
from skyledger.plans.traffic_sql import AIRPORT_POPULARITY


def _linear_regression_sql(y: str, x: str) -> str:
    return f"""
    if(count(DISTINCT {x}) > 1, regr_slope({y}, {x}), NULL) AS slope,
    if(count(DISTINCT {x}) > 1, regr_intercept({y}, {x}), NULL) AS intercept,
    if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, regr_r2({y}, {x}), NULL) AS r_squared"""


DELAY_CARRYOVER_REGRESSION = f"""
SELECT carrier, count(*) AS flights, {_linear_regression_sql("arr_delay", "dep_delay")}
FROM flights WHERE {all_not_null("carrier, dep_delay, arr_delay")} GROUP BY carrier"""

DELAY_PROPAGATION = f"""
WITH arrivals AS (
    SELECT dest AS airport, flight_date, avg(arr_delay) AS inbound
    FROM flights WHERE crs_dep_time <= 1200 AND arr_delay IS NOT NULL GROUP BY ALL),
departures AS (
    SELECT origin AS airport, flight_date, avg(dep_delay) AS outbound
    FROM flights WHERE crs_dep_time > 1200 AND dep_delay IS NOT NULL GROUP BY ALL)
SELECT airport, count(*) AS days, {_linear_regression_sql("outbound", "inbound")}
FROM arrivals JOIN departures USING (airport, flight_date) GROUP BY airport"""

POPULARITY_DISTRIBUTION_FIT = f"""
WITH ranked AS ({AIRPORT_POPULARITY})
SELECT 'power_law' AS model, count(*) AS airports, {_linear_regression_sql("ln(flights)", "ln(rank)")} FROM ranked
UNION ALL
SELECT 'exponential', count(*), {_linear_regression_sql("ln(flights)", "rank")} FROM ranked"""
