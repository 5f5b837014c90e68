"""Word counts per micro-batch over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparklytics.functions.strings import split_fields


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Counts of single-space-separated words (case-sensitive) in one batch of lines."""
    words = lines.select(F.explode(split_fields(F.col("value"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Each micro-batch's counts are written under its batch id (not cumulative)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch_word_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_word_counts(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "word", "n")
