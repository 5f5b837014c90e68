"""A directed customer-to-supplier property graph built from order lines.

Vertices: customers get id 2 x c_custkey, suppliers 2 x s_suppkey + 1 (so the
two key spaces never collide), with name and account balance. Edges: every
order line links its order's customer to its supplier; weight = number of
such lines. Endpoints missing from the vertex tables are added without
attributes. Vertices and edges are plain DataFrames; triplets are two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.session import work_path
from sparklytics.sources.tables import read_table

VERTEX_COLUMNS = ["id", "name", "balance"]


def declared_vertices(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    return customers.select((F.col("c_custkey") * 2).alias("id"), F.col("c_name").alias("name"),
                            F.col("c_acctbal").alias("balance")).unionByName(
        suppliers.select((F.col("s_suppkey") * 2 + 1).alias("id"), F.col("s_name").alias("name"),
                         F.col("s_acctbal").alias("balance")))


def order_edges(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """(src, dst, weight): joined line counts per customer-supplier pair.

    Lines are reduced to counts per (order, supplier) before the join, and
    the join output is aggregated with a partial aggregate first.
    """
    lines = (lineitem.where(F.col("l_suppkey").isNotNull())
             .groupBy("l_orderkey", "l_suppkey").agg(F.count(F.lit(1)).alias("c")))
    owners = orders.where(F.col("o_custkey").isNotNull()).select("o_orderkey", "o_custkey")
    joined = lines.join(owners, lines.l_orderkey == owners.o_orderkey)
    return joined.groupBy((F.col("o_custkey") * 2).alias("src"),
                          (F.col("l_suppkey") * 2 + 1).alias("dst")).agg(
        F.sum("c").alias("weight"))


def build_graph(customers: DataFrame, suppliers: DataFrame, orders: DataFrame,
                lineitem: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges); endpoints without a declared vertex get null attributes."""
    declared = declared_vertices(customers, suppliers)
    edges = order_edges(lineitem, orders)
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    missing = endpoints.join(declared.select("id"), "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("balance"))
    return declared.unionByName(missing), edges


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return (read_table(spark, data_dir, "customer", ["c_custkey", "c_name", "c_acctbal"]),
            read_table(spark, data_dir, "supplier", ["s_suppkey", "s_name", "s_acctbal"]),
            read_table(spark, data_dir, "orders", ["o_orderkey", "o_custkey"]),
            read_table(spark, data_dir, "lineitem", ["l_orderkey", "l_suppkey"]))


def graph_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return build_graph(*_inputs(spark, data_dir))


def graph_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the vertex and edge tables side by side; return the vertices."""
    vertices, edges = graph_tables(spark, data_dir)
    base = out_path or work_path(spark, "graph")
    edges.write.mode("overwrite").parquet(f"{base}/edges")
    vertices.write.mode("overwrite").parquet(f"{base}/vertices")
    return spark.read.parquet(f"{base}/vertices")


def filter_vertices(vertices: DataFrame, threshold: float = 5000.0) -> DataFrame:
    return vertices.where(F.col("balance") > F.lit(threshold))


def graph_filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added endpoints have no balance and never pass, so only declared vertices are read."""
    customers, suppliers, _, _ = _inputs(spark, data_dir)
    return filter_vertices(declared_vertices(customers, suppliers))


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the attributes of both endpoints.

    Endpoints added without attributes contribute only nulls, so the declared
    vertices suffice here; the left joins keep every edge.
    """
    src = vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"),
                          F.col("balance").alias("src_balance"))
    dst = vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"),
                          F.col("balance").alias("dst_balance"))
    return edges.join(src, "src", "left").join(dst, "dst", "left").select(
        "src", "dst", "weight", "src_name", "src_balance", "dst_name", "dst_balance")


def _declared_and_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers, suppliers, orders, lineitem = _inputs(spark, data_dir)
    return declared_vertices(customers, suppliers), order_edges(lineitem, orders)


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    return triplets(*_declared_and_edges(spark, data_dir))


def graph_filter_triplets(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    vertices, edges = _declared_and_edges(spark, data_dir)
    return triplets(vertices, edges.where(F.col("weight") > F.lit(min_weight)))


_GRAPH_CTE = """
decl AS (SELECT 2 * c_custkey AS id, c_name AS name, c_acctbal AS balance FROM customer
         UNION ALL SELECT 2 * s_suppkey + 1, s_name, s_acctbal FROM supplier),
e AS (SELECT 2 * o_custkey AS src, 2 * l_suppkey + 1 AS dst, COUNT(*) AS weight
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey
      WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY 1, 2),
v AS (SELECT * FROM decl UNION ALL
      SELECT id, NULL, NULL FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)
      WHERE id NOT IN (SELECT id FROM decl))"""

GRAPH_BUILD_SQL = f"WITH {_GRAPH_CTE} SELECT id, name, balance FROM v"

GRAPH_FILTER_VERTICES_SQL = f"WITH {_GRAPH_CTE} SELECT id, name, balance FROM v WHERE balance > 5000"

GRAPH_TRIPLETS_SQL = f"""WITH {_GRAPH_CTE}
SELECT e.src, e.dst, e.weight, s.name AS src_name, s.balance AS src_balance,
       d.name AS dst_name, d.balance AS dst_balance
FROM e LEFT JOIN v s ON e.src = s.id LEFT JOIN v d ON e.dst = d.id"""

GRAPH_FILTER_TRIPLETS_SQL = GRAPH_TRIPLETS_SQL + " WHERE e.weight > 5"
