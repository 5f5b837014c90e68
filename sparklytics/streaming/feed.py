"""Streaming jobs over the rating feed: exactly-once ingest, history accumulation
and online retraining of the recommender.

A redelivered message keeps its offset. A micro-batch therefore takes only messages
whose offsets no earlier batch has taken from their partition. Broker times and the order
of arrival play no part, so late messages stay.
Every micro-batch writes its output under its own batch id and overwrites it
on replay, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklytics.operators import recommend
from sparklytics.plans.feed import MESSAGE_KEY, RECORD_COLUMNS, classify_records, explode_records

PARTITION_KEY = MESSAGE_KEY[:2]
RANGES = "topic STRING, kafka_partition INT, first BIGINT, last BIGINT"
OFFSETS_A_BLOCK = 1 << 16


def joined_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges ``first`` to ``last`` with those that touch or overlap made one, by ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reached + 1, F.lit(False)).cast("int")
    return (ranges.withColumn("apart", apart).withColumn("island", F.sum("apart").over(order))
            .groupBy(*keys, "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("island"))


def new_messages(batch: DataFrame, batch_id: int, offsets_dir: str) -> DataFrame:
    """Messages that no earlier batch has taken, each once; stores the offsets taken so far.

    What was taken is a set of offset ranges for each partition of the topic, usually a single one,
    so a message that arrives after later ones is still new. Each batch reads what the
    batch before it stored and nothing else; a replayed batch gives the same messages again.
    """
    spark = batch.sparkSession
    taken = spark.createDataFrame([], RANGES) if batch_id == 0 else \
        spark.read.schema(RANGES).parquet(f"{offsets_dir}/batch_id={batch_id - 1}")
    offsets = batch.select(*PARTITION_KEY, F.col("kafka_offset").alias("first"),
                           F.col("kafka_offset").alias("last"),
                           F.floor(F.col("kafka_offset") / OFFSETS_A_BLOCK).alias("block")).distinct()
    # Within blocks first, so that no task has to put all offsets of a partition in order.
    added = joined_ranges(offsets, [*PARTITION_KEY, "block"]).drop("block")
    joined_ranges(taken.unionByName(added), PARTITION_KEY) \
        .write.mode("overwrite").parquet(f"{offsets_dir}/batch_id={batch_id}")
    known = [F.col(f"batch.{c}") == F.col(f"taken.{c}") for c in PARTITION_KEY]
    return (batch.alias("batch").join(
        taken.alias("taken"), [*known, F.col("kafka_offset").between(F.col("first"), F.col("last"))],
        "left_anti").dropDuplicates(MESSAGE_KEY))


def decode_batch(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    typed = classify_records(explode_records(messages))
    good = typed.where(F.col("valid") & (F.col("rating") > 0)).select(*RECORD_COLUMNS)
    bad = typed.where(~F.col("valid")).select(*MESSAGE_KEY, "record_no", "raw")
    return good, bad


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(feed: DataFrame, history_dir: str, quarantine_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Decode each micro-batch and append its ratings to the history table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = decode_batch(new_messages(batch, batch_id, f"{history_dir}-offsets"))
        good.write.mode("overwrite").parquet(f"{history_dir}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    writer = (feed.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_history(spark, history_dir: str) -> DataFrame:
    return spark.read.parquet(history_dir).select(*RECORD_COLUMNS)


def seed_history(batch_ratings: DataFrame, history_dir: str) -> None:
    """Write the batch part of the rating history (source 'batch') as its own partition."""
    batch_ratings.select("user_id", "movie_id", "rating", F.lit("batch").alias("source")) \
        .write.mode("overwrite").parquet(f"{history_dir}/batch_id=-1")


def start_accumulation(feed: DataFrame, history_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each feed rating once to a history already seeded with batch ratings."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, _ = decode_batch(new_messages(batch, batch_id, f"{history_dir}-offsets"))
        good.select("user_id", "movie_id", "rating", F.lit("feed").alias("source")) \
            .write.mode("overwrite").parquet(f"{history_dir}/batch_id={batch_id}")

    writer = (feed.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_accumulated(spark, history_dir: str) -> DataFrame:
    return spark.read.parquet(history_dir).select("user_id", "movie_id", "rating", "source")


def start_retraining(feed: DataFrame, history_dir: str, holdout: DataFrame, catalogue: DataFrame,
                     seen: DataFrame, work_dir: str, checkpoint: str, rank: int = 12,
                     reg: float = 0.1, iterations: int = 20, n: int = 10, seed: int = 42,
                     available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: add the batch's ratings to the history, refit, compare the
    holdout RMSE with the mean baseline and the best model so far, promote an
    improved model (saved before it is logged), and recommend to the batch's
    users from the promoted model. Batches without messages are skipped.

    The round log, models and recommendations are keyed by batch id, so a
    replayed batch rewrites its own entries.
    """
    holdout = holdout.persist()

    def best_so_far(spark, batch_id: int):
        try:
            log = read_rounds(spark, work_dir)
        except AnalysisException:
            return None
        earlier = log.where((F.col("batch_id") < batch_id) & F.col("promoted"))
        return earlier.orderBy(F.col("rmse").asc(), F.col("batch_id").desc()).first()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        good, _ = decode_batch(new_messages(batch, batch_id, f"{history_dir}-offsets"))
        if batch.isEmpty():
            return
        good.select("user_id", "movie_id", "rating", F.lit("feed").alias("source")) \
            .write.mode("overwrite").parquet(f"{history_dir}/batch_id={batch_id}")
        history = read_accumulated(spark, history_dir)
        factors = recommend.fit_factors(history, rank, iterations, reg, seed)
        rmse = recommend.rmse_with_coverage(holdout, factors).first()["rmse"]
        mean = history.agg(F.avg("rating")).first()[0]
        base = holdout.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
        best = best_so_far(spark, batch_id)
        promoted = rmse is not None and (best is None or rmse < best["rmse"])
        model_path = f"{work_dir}/models/batch_id={batch_id}"
        if promoted:
            factors.write.mode("overwrite").parquet(model_path)
        gain = None if rmse is None or not base else (base - rmse) / base * 100.0
        entry = {"rmse": rmse, "baseline_rmse": base,
                 "gain_percent": gain, "promoted": promoted,
                 "model": model_path if promoted else (best["model"] if best else None)}
        spark.createDataFrame([(json.dumps(entry),)], "value STRING").write.mode("overwrite") \
            .text(f"{work_dir}/rounds/batch_id={batch_id}")
        if entry["model"]:
            current = spark.read.parquet(entry["model"])
            users = good.select("user_id").distinct()
            all_seen = seen.select("user_id", "movie_id").unionByName(
                history.select("user_id", "movie_id"))
            recs = recommend.rank_unseen(users, current, catalogue,
                                         all_seen, n, "predicted")
            recs.write.mode("overwrite").parquet(f"{work_dir}/recommendations/batch_id={batch_id}")

    writer = (feed.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_rounds(spark, work_dir: str) -> DataFrame:
    """The round log: one row per micro-batch (batch id from the folder name)."""
    log = spark.read.json(f"{work_dir}/rounds")
    return log.select(F.col("batch_id").cast("bigint").alias("batch_id"),
                      F.col("rmse").cast("double").alias("rmse"),
                      F.col("baseline_rmse").cast("double").alias("baseline_rmse"),
                      F.col("gain_percent").cast("double").alias("gain_percent"),
                      F.col("promoted").cast("boolean").alias("promoted"),
                      F.col("model").cast("string").alias("model"))


def recommend_after_feed(history: DataFrame, feed_users: DataFrame, seen: DataFrame,
                         catalogue: DataFrame, rank: int = 12, reg: float = 0.1,
                         iterations: int = 20, n: int = 10, seed: int = 42) -> DataFrame:
    """Top ``n`` unseen catalogue movies for each feed user from a model fitted on
    the final history; users without factors get no rows."""
    factors = recommend.fit_factors(history, rank, iterations, reg, seed)
    ranked = recommend.rank_unseen(feed_users, factors, catalogue, seen, n, "predicted")
    return recommend.with_titles(ranked, catalogue,
                                 ["user_id", "position", "movie_id", "title", "predicted"])
