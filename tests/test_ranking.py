"""Tests for the skew-handling operators, checked against plain Python reference results."""

from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacelake.operators.joins import can_broadcast, join_dimension
from pacelake.operators.ranking import with_distributed_row_number, top_n_per_key
from pacelake.session import temporary_settings
from tests.builders import NO_BROADCAST, make_df, values


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(-40, 40)),
        st.none() | st.integers(0, 9),
        min_size=8,
    ),
    block_size=st.integers(1, 30),
)
def test_distributed_row_number_matches_global_sort(spark, rows, block_size):
    expected = []
    for key, group in groupby(sorted(rows), key=lambda pair: pair[0]):
        times = [time for _, time in group]
        for index, time in enumerate(times):
            preceding_values = [
                rows[key, prev_time]
                for prev_time in times[:index]
                if rows[key, prev_time] is not None
            ]
            expected.append(
                (key, time, index + 1, len(times), max(preceding_values, default=None))
            )
    df = make_df(
        spark,
        "key int, time int, value int",
        [(*pair, value) for pair, value in rows.items()],
    )
    block = F.floor(F.col("time") / block_size)
    numbered_df = with_distributed_row_number(
        df, ["key"], block, ["time"], "position", "total", {"best": "value"}
    )
    assert values(numbered_df, "key", "time", "position", "total", "best") == expected


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_key(df, ["key"], [F.desc("id")], 2, "rank")
    assert values(top_df, "key", "rank", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_join_dimension_distributes_skewed_key_without_broadcast(spark):
    fact_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 8000, 0).otherwise(F.col("id"))
    )
    dimension_df = make_df(
        spark, "key bigint, label string", [(0, "hot"), (8000, "cold"), (-1, "unused")]
    )
    assert can_broadcast(dimension_df)
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert not can_broadcast(dimension_df)
        joined_df = join_dimension(fact_df, dimension_df, ["key"], spread_by=["id"])
        assert values(joined_df.groupBy("label").count(), "label", "count") == [
            (None, 999),
            ("cold", 1),
            ("hot", 8000),
        ]
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 3000
        )
