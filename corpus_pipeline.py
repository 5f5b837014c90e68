"""A training corpus from raw documents, stage by stage.

Quality rules drop junk, one document of each group of near duplicates stays,
documents that contain benchmark items go, secrets are masked, and the texts
become token ids. Each stage writes its result to shared storage and the next
one reads it, so a lost executor costs at most the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklytics.llm.bpe_transducer import default_vocabulary, with_token_ids
from sparklytics.llm.dart_minhash import drop_near_duplicates
from sparklytics.llm.decontamination import drop_contaminated
from sparklytics.llm.quality_rules import keep_good_documents, learn_quality_rules
from sparklytics.llm.secret_scan import default_ranks, mask_secrets
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    rules = learn_quality_rules(docs, read_table(spark, folder, "labels"))
    return keep_good_documents(docs, rules)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought in line."""
    return mask_secrets(docs, default_ranks()).selectExpr(
        *[f"cast(length(text) as {t}) as n_chars" if c == "n_chars" else f"`{c}`"
          for c, t in docs.dtypes])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the text."""
    return with_token_ids(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unleaked),
    ("secrets", hide_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last result."""
    docs = read_table(spark, folder, "documents")
    target = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
