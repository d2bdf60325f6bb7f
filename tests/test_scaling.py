"""Test that skew-handling operators match Spark's built-in results while spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.scans import get_stage_row_counts
from tillcast.scaling.batches import split_into_range_batches
from tillcast.scaling.lookup import lookup
from tillcast.scaling.ordered import add_running_sums_and_leads
from tillcast.scaling.quantiles import describe

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows have key 0, a sixth have a null key and a third share one value."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 41)
    value = F.when(row_id % 3 == 0, 5).when(row_id % 17 != 0, F.hash(row_id) % 1000)
    return spark.range(6000).select(row_id, key.alias("key"), value.alias("value"))


def largest_task_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(key, str(key)) for key in (None, *range(30))], "key int, name string"
    )
    expected = skewed.join(lookup_df, skewed.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(lookup(skewed, lookup_df, ["key"], "id", how), expected)


def test_salted_lookup_spreads_hot_key_across_partitions(skewed):
    assert (
        largest_task_share(lookup(skewed, skewed.groupBy("key").count(), ["key"], "id"))
        < 0.3
    )


@pytest.fixture
def room_for_twenty(as_if_large, monkeypatch):
    """Limit broadcasts to 20 rows of two numeric columns."""
    monkeypatch.setattr("tillcast.scaling.lookup.BROADCAST_LIMIT_BYTES", 20 * 32)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_partial_broadcast_lookup_matches_plain_join(
    spark, skewed, room_for_twenty, how
):
    lookup_rows = [(None, None), *((key, key % 5 or None) for key in range(30))]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, count int")
    expected = skewed.join(lookup_df, skewed.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    result = lookup(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(result, expected)
    assert result.dtypes == expected.dtypes
    assert 0 < sum(get_stage_row_counts(result, "Shuffle")) < 0.4 * skewed.count()


def test_equally_frequent_keys_fill_broadcast_without_exceeding_limit(
    spark, room_for_twenty
):
    df = spark.range(3000).withColumn("key", F.col("id") % 30)
    lookup_df = spark.range(30).select(
        F.col("id").alias("key"), (-F.col("id")).alias("negated")
    )
    result = lookup(df, lookup_df, ["key"], "id")
    assert_same_rows(result, df.withColumn("negated", -F.col("key")))
    assert 15 <= max(get_stage_row_counts(result, "Broadcast")) <= 20


def test_inaccurate_key_counts_do_not_affect_lookup_result(
    spark, skewed, room_for_twenty
):
    lookup_df = skewed.groupBy("key").count()
    key_counts = spark.createDataFrame([(7, 500), (8, 0), (99, 9)], "key long, n long")
    result = lookup(skewed, lookup_df, ["key"], "id", uses=key_counts)
    assert_same_rows(
        result, skewed.withColumn("count", F.count("*").over(Window.partitionBy("key")))
    )
    assert largest_task_share(result) < 0.3


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sums_and_leads_match_window_functions(skewed, keys):
    result = add_running_sums_and_leads(
        skewed, keys, ["value", "id"], {"ids": F.col("id")}, following=["key"]
    )
    ordered_window = Window.partitionBy(*keys).orderBy("value", "id")
    key_window = Window.partitionBy(*keys)
    expected_cols = [
        F.sum("id").over(ordered_window),
        F.sum("id").over(key_window),
        F.lead("key").over(ordered_window),
    ]
    assert_same_rows(result, skewed.select("*", *expected_cols))
    assert largest_task_share(result) < 0.2


def test_quantiles_are_exact(skewed):
    quartiles = (F.percentile("value", fraction) for fraction in (0.25, 0.5, 0.75))
    expected = skewed.groupBy("key").agg(
        F.count("value"),
        F.avg("value"),
        F.stddev("value"),
        F.min("value"),
        *quartiles,
        F.max("value")
    )
    assert_same_rows(describe(skewed, ["key"], F.col("value")), expected)


def test_range_batches_are_contiguous_and_cover_all_rows(skewed):
    batches = [
        sorted(row.id for row in batch.collect())
        for batch in split_into_range_batches(skewed, "id", 3)
    ]
    assert sum(batches, []) == list(range(6000))
    assert all(1900 < len(batch) < 2100 for batch in batches)


def test_running_sums_are_unchanged_after_shuffle_output_loss(spark, skewed):
    result = add_running_sums_and_leads(
        skewed, ["key"], ["value", "id"], {"ids": F.col("id")}
    )
    expected = result.collect()
    # Simulate losing the only executor by unregistering its map outputs, as Spark does on executor failure.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)


@pytest.mark.parametrize("key", ["0", "IF(id BETWEEN 20 AND 270, 20, id)"])
def test_hot_key_is_split_across_batches(spark, key):
    df = spark.range(300).withColumn("key", F.expr(key))
    ids = [
        sorted(row.id for row in batch.collect())
        for batch in split_into_range_batches(df, "key", 3, then_by="id")
    ]
    assert sum(ids, []) == list(range(300)) and list(map(len, ids)) == pytest.approx(
        [100] * 3, abs=2
    )
