"""People read from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.session import work_path
from sparklytics.sources.tables import read_table


def parse_people(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame, str]:
    """(people, invalid lines, schema inferred from all valid lines).

    A valid line is one JSON object. Missing fields and JSON nulls become
    null; an address object without fields stays an address.
    """
    text = F.trim(F.regexp_replace(F.col(line_col), r"^\s+|\s+\z", ""))
    # Inside a list, text after the object makes the whole value invalid.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    parsed = (lines.where(text != "")
              .select(F.col(line_col).alias("raw"), listed.alias("listed"))
              .select("raw", F.try_variant_get("listed", "$[0]", "variant").alias("v"),
                      F.try_variant_get("listed", "$[1]", "variant").isNotNull().alias("more")))
    valid = F.coalesce(F.schema_of_variant("v").startswith("OBJECT") & ~F.col("more"), F.lit(False))
    good = parsed.where(valid)
    address = F.try_variant_get("v", "$.address", "variant")
    people = good.select(
        F.try_variant_get("v", "$.name", "string").alias("name"),
        F.try_variant_get("v", "$.age", "bigint").alias("age"),
        F.when(F.schema_of_variant(address).startswith("OBJECT"), F.struct(
            F.try_variant_get("v", "$.address.city", "string").alias("city"),
            F.try_variant_get("v", "$.address.state", "string").alias("state"))).alias("address"))
    schema = good.agg(F.schema_of_variant_agg("v")).first()[0]
    return people, parsed.where(~valid).select("raw"), schema


def json_people_scan(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed people; invalid lines and the inferred schema are written beside them."""
    people, invalid, schema = parse_people(read_table(spark, data_dir, "people_lines"))
    base = out_path or work_path(spark, "people")
    invalid.write.text(f"{base}/quarantine")
    spark.createDataFrame([(schema,)], "value string").write.text(f"{base}/schema")
    return people
