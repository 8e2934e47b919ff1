from random import Random

import pytest
from pyspark.sql.functions import desc, desc_nulls_last, spark_partition_id

from tests.helpers import assert_same_rows, create_df
from tillsight.operators.ordering import (
    FrameExtent,
    running_count,
    running_max,
    running_sum,
    scan,
    with_global_rank,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "key string, id int, value int"


@pytest.fixture
def rows():
    rng = Random(1)
    keys = ["hot"] * 30 + [None] * 15 + list("abcdefghijklmno")
    values = [None, -3, 1, 2, 9]
    return [(rng.choice(keys), index, rng.choice(values)) for index in range(600)]


def test_scan_matches_sequential_per_group_reference(spark, rows):
    def aggregate_non_null(agg_func, values):
        non_null_values = [value for value in values if value is not None]
        return agg_func(non_null_values) if non_null_values or agg_func is sum else None

    expected = []
    for key in {key for key, _, _ in rows}:
        group = [row for row in reversed(rows) if row[0] == key]
        values = [value for _, _, value in group]
        running_sums = [
            aggregate_non_null(sum, values[: index + 1]) for index in range(len(group))
        ]
        for index, row in enumerate(group):
            preceding_max = aggregate_non_null(max, values[:index])
            following_sum = aggregate_non_null(sum, values[index + 1 :])
            peak = max(running_sums[: index + 1])
            expected.append(
                (
                    *row,
                    index + 1,
                    running_sums[index],
                    preceding_max,
                    following_sum,
                    len(group),
                    peak,
                )
            )

    first_pass = {
        "number": running_count(),
        "sum": running_sum("value"),
        "before": running_max("value", FrameExtent.BEFORE),
        "after": running_sum("value", FrameExtent.AFTER),
        "size": running_count(FrameExtent.WHOLE),
    }
    second_pass = {"peak": running_max("sum")}
    result_df = scan(
        create_df(spark, rows, SCHEMA), ["key"], [desc("id")], first_pass, second_pass
    )
    assert_same_rows(result_df, expected)


def test_scan_distributes_hot_key_across_partitions(spark, rows):
    result_df = scan(
        create_df(spark, rows, SCHEMA), ["key"], ["id"], {"number": running_count()}
    )
    assignments = result_df.select(
        "key", "number", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in assignments if row.key == "hot"}) > 1


def test_scan_assigns_each_range_to_its_own_partition(spark, rows):
    passes = {"number": running_count()}, {"peak": running_max("number")}
    result_df = scan(create_df(spark, rows, SCHEMA), [], ["id"], *passes)
    assignments_df = result_df.select("peak", spark_partition_id().alias("task"))
    partition_ids = [row.task for row in sorted(assignments_df.collect())]
    assert partition_ids == sorted(partition_ids)
    assert len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_scan_handles_empty_input(spark):
    assert scan(
        create_df(spark, [], SCHEMA), ["key"], ["id"], {"number": running_count()}
    ).isEmpty()


def test_global_rank_is_consecutive_across_ties_and_partitions(spark, rows):
    ranked_df, row_count = with_global_rank(
        create_df(spark, rows, SCHEMA), "rank", desc_nulls_last("value"), "id"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
    assert row_count == len(rows)
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_global_rank_handles_empty_input(spark):
    ranked_df, row_count = with_global_rank(create_df(spark, [], SCHEMA), "rank", "id")
    assert (ranked_df.collect(), row_count) == ([], 0)
