"""Test that repeated executor loss does not change job results."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from logweir.plans.catalog import QUERIES
from tests.comparing import assert_results_equal, run_sql


@pytest.fixture
def losses(spark, monkeypatch) -> Counter:
    """Simulate executor loss by dropping all cached blocks and shuffle output before each write."""
    jvm_context = spark.sparkContext._jsc.sc()
    spark_env = jvm_context.env()
    df_class = type(spark.range(0))
    loss_counts = Counter()
    original_write = df_class.write.fget

    def write_after_executor_loss(df: DataFrame):
        for rdd_info in jvm_context.getRDDStorageInfo():
            spark_env.blockManager().master().removeRdd(rdd_info.id(), True)
            loss_counts["caches"] += 1
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_after_executor_loss))
    return loss_counts


@pytest.mark.parametrize(
    "name", ["save_transform_call_job", "late_records", "drop_producer_retries"]
)
def test_lost_partitions_are_recomputed_deterministically(
    spark, odd_dir, as_at_scale, losses, name
):
    assert_results_equal(
        QUERIES[name].run(spark, odd_dir), run_sql(QUERIES[name].sql, odd_dir)
    )
    assert losses["caches"] > 0
