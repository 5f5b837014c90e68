"""Jobs over the events table (event_id, ts, user_id, event_type, value, props JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.sources.tables import read_table


def json_integer_field(props: str, key: str):
    """64-bit integer value of a top-level key of a JSON object; null otherwise.

    Non-objects, invalid JSON, a missing key and non-integer values (text,
    fractions, out-of-range numbers) all give null.
    """
    # Inside a list, text after the object makes the whole value invalid.
    parsed = F.from_json(F.concat(F.lit("["), F.col(props), F.lit("]")),
                         f"array<struct<`{key}`: bigint>>",
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    is_object = F.col(props).rlike(r"^\s*\{")
    return F.when(is_object & (F.size(parsed) == 1), F.get(parsed, F.lit(0))[key])


def event_props_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events", ["event_id", "props"])
    return events.select("event_id", json_integer_field("props", "k").alias("k"))


EVENT_PROPS_SQL = """
SELECT event_id,
       CASE WHEN props IS NOT NULL AND JSON_VALID(props) AND JSON_TYPE(props) = 'OBJECT'
                 AND JSON_TYPE(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(JSON_EXTRACT(props, '$.k') AS BIGINT) END AS k
FROM events
"""
