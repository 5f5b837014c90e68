from collections import Counter

import pytest

from sparklytics.operators.joins import frequent_keys, join_frequent


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_rows_of_a_common_key_stay_spread(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(0, 4000, numPartitions=8).selectExpr("if(id % 2 = 0, 'the', cast(id as string)) AS word", "id")
        counts = rows.groupBy("word").count()
        frequent = frequent_keys(counts, "word", "count")
        assert [r.word for r in frequent.collect()] == ["the"]
        joined = join_frequent(rows, counts.where("word <> '7'"), "word", frequent)
        assert joined.count() == 3999 and joined.where("word = 'the' AND count = 2000").count() == 2000
        held = Counter(part for part, word in joined.rdd.mapPartitionsWithIndex(
            lambda i, part: [(i, row.word) for row in part]).collect() if word == "the")
        assert max(held.values()) <= 250
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_rows(spark):
    rows = spark.createDataFrame([], "word string, id long")
    counts = rows.groupBy("word").count()
    assert join_frequent(rows, counts, "word", frequent_keys(counts, "word", "count")).isEmpty()
