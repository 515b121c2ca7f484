"""Quarantine for flights with a delimiter in a field, which would be misparsed if written as unquoted CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.formatting import any_field_contains_delimiter
from skyledger.schema import Layout
from skyledger.scratch import observe
from skyledger.sinks.tables import write_result_table


def send_with_quarantine(
    flights: DataFrame,
    layout: Layout,
    quarantine_path: str,
    send_fn: Callable[[DataFrame], None],
) -> int:
    """Pass flights serializable in ``layout`` to ``send_fn``, quarantine the rest and return the quarantined count.

    The count is collected while sending, so fully valid input is read once and creates no quarantine table.
    """
    observed_df, observation = observe(
        flights, unwritable=F.count_if(any_field_contains_delimiter(layout))
    )
    send_fn(observed_df.filter(~any_field_contains_delimiter(layout)))
    quarantined_count = observation.get["unwritable"]
    if quarantined_count or storage.exists(flights.sparkSession, quarantine_path):
        write_result_table(
            flights.filter(any_field_contains_delimiter(layout)), quarantine_path
        )
    return quarantined_count
