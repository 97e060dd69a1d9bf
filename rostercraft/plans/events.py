"""Jobs over the event log, a typed table that is validated under a contract of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostercraft.contract import Contract, Field
from rostercraft.operators.validation import COPIES, ERRORS, validate_table
from rostercraft.session import read_table

#: Events need all of their fields; properties may be absent.
EVENT = Contract(
    fields=(
        Field("event_id", rule="positive_integer"),
        Field("user_id", rule="positive_integer"),
        Field("event_type"),
        Field("value"),
        Field("event_date", ("ts",), rule="date_format"),
    )
)

#: What :func:`validated_events` returns, for the table ``events``.
VALIDATED_EVENTS_SQL = r"""
WITH spaces AS (
    SELECT string_agg(chr(c::INTEGER), '') AS ws
    FROM (SELECT unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
                         8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS c)
), cells AS (
    SELECT event_id, user_id, trim(event_type, ws) AS event_type, CASE WHEN NOT isnan(value) THEN value END AS value,
           ts, trim(props, ws) AS props
    FROM events, spaces
), groups AS (
    SELECT event_id, user_id, event_type, value, ts, props, count(*) AS copies
    FROM cells
    GROUP BY ALL
)
SELECT event_id, user_id, event_type, value, CAST(ts AS DATE) AS event_date, props, copies,
       list_filter([
           CASE WHEN event_id IS NULL THEN '''event_id'' is required but missing or empty.' END,
           CASE WHEN user_id IS NULL THEN '''user_id'' is required but missing or empty.' END,
           CASE WHEN coalesce(event_type, '') = '' THEN '''event_type'' is required but missing or empty.' END,
           CASE WHEN value IS NULL THEN '''value'' is required but missing or empty.' END,
           CASE WHEN ts IS NULL THEN '''event_date'' is required but missing or empty.' END,
           CASE WHEN event_id < 1 THEN '''event_id'' must be a positive integer, got: ''' || event_id || '''.' END,
           CASE WHEN user_id < 1 THEN '''user_id'' must be a positive integer, got: ''' || user_id || '''.' END
       ], lambda x: x IS NOT NULL) AS errors
FROM groups
"""


def validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event with its number of copies and all reasons why it is invalid."""
    found = validate_table(read_table(spark, data_dir, "events"), EVENT)
    day = F.to_date("event_date").alias("event_date")
    return found.select("event_id", "user_id", "event_type", "value", day, "props", COPIES, ERRORS)
