"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklytics.llm import (
    bpe_transducer, dart_minhash, decontamination, filter_audit, license_scan, log_bilinear,
    quality_rules, secret_scan, simhash, token_files, url_vocabulary, whitening,
)
from sparklytics.session import work_path
from sparklytics.sources.tables import read_table

END_OF_DOCUMENT = 2


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their URL."""
    pages = read_table(spark, folder, "pages", ["page_id", "url"])
    return url_vocabulary.judge_urls(pages).drop("url")


def document_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of ids and text."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return bpe_transducer.round_trip_digests(docs, bpe_transducer.default_vocabulary())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and other random strings."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return secret_scan.secret_spans(docs, secret_scan.default_ranks())


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read them back by document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    target = work_path(spark, "token-files")
    token_files.write_token_files(docs, target, bpe_transducer.default_vocabulary(),
                                  END_OF_DOCUMENT)
    return token_files.read_token_digests(spark, target)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences documents name."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return license_scan.scan_licenses(docs)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return dart_minhash.near_duplicate_classes(docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by statistics of their text and rules learned from labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, folder, "labels"))
    judged = quality_rules.judge_documents(docs, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return decontamination.contaminated_documents(docs, read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under word counts and under a neural model."""
    return log_bilinear.score_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return filter_audit.audit_filters(docs, read_table(spark, folder, "labels"))


def document_fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, in hexadecimal digits, and the class it links to."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.fingerprint_classes(docs).withColumn("fingerprint", digits)


def grid_point(vector: Column) -> Column:
    """A vector of finite numbers on a grid of 64 steps a unit, as positive whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + 1_000_000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on a grid, whitened: one row for each of its leading components.

    ``deviation`` is exact, and null where it exceeds a 64-bit integer.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = (read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).where(finite)
            .select("vec_id", grid_point(F.col("embedding")).alias("point")))
    found, fitted = whitening.whiten(rows, "point")
    n, sums, explained, error = (
        (fitted.n, fitted.sums, fitted.explained, fitted.identity_error) if fitted
        else (0, [0], [0.0], 0.0))
    apart = F.zip_with("point", F.lit(sums), lambda x, total: x * n - total)
    squares = F.aggregate(apart, F.lit(0).cast("long"),
                          lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    return (rows.join(found.withColumn("deviation", squares), "point")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.element_at(F.lit(explained), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
