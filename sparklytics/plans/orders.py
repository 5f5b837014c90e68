"""Orders with their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.sources.tables import read_table


def all_joins(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The inner, left, right and full join of both tables, told apart by ``join_type``.

    One full join holds the rows of all four: matched rows belong to each,
    unmatched ones to the full join and that of their side. Orders without a customer
    match nothing, so they stay out of the join.
    """
    left = orders.select("o_orderkey", "o_custkey", "o_totalprice", F.lit(True).alias("__order"))
    right = customers.select("c_custkey", "c_name", F.lit(True).alias("__customer"))
    known = F.col("o_custkey").isNotNull()
    joined = left.where(known).join(right, F.col("o_custkey") == F.col("c_custkey"), "full") \
        .unionByName(left.where(~known), allowMissingColumns=True)
    kinds = (F.when(F.col("__order").isNull(), F.array(F.lit("right"), F.lit("full")))
             .when(F.col("__customer").isNull(), F.array(F.lit("left"), F.lit("full")))
             .otherwise(F.array(*map(F.lit, ("inner", "left", "right", "full")))))
    return joined.select(F.explode(kinds).alias("join_type"), "o_orderkey", "o_custkey",
                         "o_totalprice", "c_custkey", "c_name")


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_joins(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer"))


JOIN_ORDERS_CUSTOMERS_SQL = " UNION ALL ".join(
    f"""SELECT '{kind}' AS join_type, o_orderkey, o_custkey, o_totalprice, c_custkey, c_name
FROM orders {kind} JOIN customer ON o_custkey = c_custkey"""
    for kind in ("inner", "left", "right", "full"))
