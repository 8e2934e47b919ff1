from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from tests.helpers import assert_same_rows, create_df
from tillsight.operators import joins


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 2000 + [None] * 50 + [str(n) for n in range(300)]
    return create_df(spark, list(enumerate(keys)), "row_seq bigint, key string")


@pytest.fixture
def table(spark):
    keys = ["hot", None, "unused", *(str(n) for n in range(0, 300, 2))]
    return create_df(spark, list(enumerate(keys)), "value int, key string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(rows, table, as_on_a_cluster, how):
    assert_same_rows(
        joins.skew_aware_join(rows, table, ["key"], how), rows.join(table, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(rows, table, as_on_a_cluster):
    partition_sizes = Counter(
        joins.skew_aware_join(rows, table, ["key"])
        .select(spark_partition_id())
        .collect()
    )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(spark.range(50))
    assert not joins.fits_broadcast(spark.range(1).select(repeat(lit("x"), 2000)))


def test_heavily_loaded_bloom_filter_has_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1024)
    filtered_df = joins.bloom_prefilter(spark.range(105_000), spark.range(5000), ["id"])
    assert filtered_df.filter("id < 5000").count() == 5000
    assert filtered_df.filter("id >= 5000").count() < 2000


def test_duplicate_candidates_are_limited_to_groups_matching_predicate(spark):
    df = spark.range(7).selectExpr("id", "id div 2 AS pair")
    passthrough_df, candidates_df = joins.sifted(
        df, ["pair"], involving=col("id").isin(3, 6)
    )
    assert_same_rows(candidates_df.select("id"), [(2,), (3,)])
    assert_same_rows(passthrough_df.select("id"), [(0,), (1,), (4,), (5,), (6,)])
