"""SQL fragments shared by the DuckDB reference queries."""

# Text column and field order of each text table, deliberately duplicated so the SQL also validates the layouts.
TEXT_FIELDS = {
    "flight_lines": "line: flight_date day_of_week crs_dep_time carrier_alt carrier origin dest dep_delay arr_delay",
    "leg_lines": "line: flight_date crs_dep_time carrier flight_num origin dest arr_delay",
    "route_lines": "line: origin dest",
    "delay_messages": "payload: flight_date day_of_week crs_dep_time carrier origin dest dep_delay arr_delay",
    "leg_messages": "payload: flight_date crs_dep_time carrier flight_num origin dest arr_delay",
    "route_messages": "payload: origin dest",
}

_TYPED_FIELDS = {
    "flight_date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "day_of_week": ("[1-7]", "INTEGER"),
    "crs_dep_time": ("[0-9]{1,4}", "INTEGER"),
    "dep_delay": (r"-?[0-9]+(\.[0-9]+)?", "DOUBLE"),
    "arr_delay": (r"-?[0-9]+(\.[0-9]+)?", "DOUBLE"),
}

WEEKDAY = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_of_week]"
MONTH_START = "date_trunc('month', flight_date)::DATE"
LEG_FIELDS = "flight_date, crs_dep_time, carrier, flight_num, origin, dest, arr_delay"


def fields(table: str) -> list[str]:
    return TEXT_FIELDS[table].split()[1:]


def decoded(table: str) -> str:
    """Build a subquery that adds ``parts`` (null if the field count is wrong) and the typed fields to ``table``."""
    text_column = TEXT_FIELDS[table].partition(":")[0]
    exprs = []
    for position, field in enumerate(fields(table), 1):
        part = f"parts[{position}]"
        if field in _TYPED_FIELDS:
            pattern, sql_type = _TYPED_FIELDS[field]
            exprs.append(
                f"if(regexp_full_match({part}, '{pattern}'), try_cast({part} AS {sql_type}), NULL) AS {field}"
            )
        else:
            exprs.append(f"nullif({part}, '') AS {field}")
    parts = f"if(len(string_split({text_column}, ',')) = {len(exprs)}, string_split({text_column}, ','), NULL)"
    return (
        f"(SELECT *, {', '.join(exprs)} FROM (SELECT *, {parts} AS parts FROM {table}))"
    )


def all_not_null(columns: str) -> str:
    """Build a predicate that requires all of the comma-separated ``columns`` to be non-null."""
    return " AND ".join(
        f"{column.strip()} IS NOT NULL" for column in columns.split(",")
    )


def round_two_decimals(expr: str) -> str:
    return f"floor(({expr}) * 100 + 0.5) / 100"


def counted(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"
