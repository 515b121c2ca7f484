"""DuckDB reference SQL for the network queries that have a unique solution."""

from skyledger.plans.common_sql import all_not_null

CARRIER_NETWORK_COMPONENTS = f"""
WITH RECURSIVE flown AS (SELECT carrier, origin, dest FROM flights WHERE {all_not_null("carrier, origin, dest")}),
links AS (SELECT carrier, origin AS airport, dest AS other FROM flown UNION SELECT carrier, dest, origin FROM flown),
linked AS (
    SELECT DISTINCT carrier, airport, airport AS other FROM links
    UNION
    SELECT a.carrier, a.airport, b.other FROM linked a JOIN links b ON b.carrier = a.carrier AND b.airport = a.other)
SELECT carrier, airport, min(other) AS component, count(*) AS airports FROM linked GROUP BY ALL"""

FEWEST_LEGS = """
WITH RECURSIVE routes AS MATERIALIZED (SELECT DISTINCT origin, dest FROM flights WHERE origin <> dest),
chains(origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM routes
    UNION ALL
    SELECT DISTINCT c.origin, r.dest, c.legs + 1 FROM chains c JOIN routes r ON r.origin = c.dest
    ANTI JOIN recurring.chains known ON known.origin = c.origin AND known.dest = r.dest)
SELECT * FROM chains WHERE origin <> dest"""
