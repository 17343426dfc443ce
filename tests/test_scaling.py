"""Tests for the physical plan properties needed to handle large and skewed data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart.analytics.trends import weekly_trending_movies
from reelmart.operators.cleaning import drop_incomplete, first_per_key
from reelmart.operators.graphs import EdgesByEnd
from reelmart.operators.joins import lookup
from reelmart.operators.ranking import number_rows
from reelmart.plans import shaping
from reelmart.scratch import (
    release_materialized,
    frees_scratch,
    materialize,
    shared_folder,
    write_and_read,
)
from reelmart.sources.dataset import read_table
from tests.support import assert_rows_equal, final_plan

N_ROWS = 30_000


@pytest.fixture
def as_if_large(settings, many_partitions):
    """Simulate large data by disabling automatic broadcast joins and lowering AQE size thresholds to a few KB."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(thresholds):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where hot key 0 has two thirds of the rows and every other key has one row."""
    key = F.when(F.col("id") >= N_ROWS // 3, 0).otherwise(F.col("id") + 1)
    return spark.range(0, N_ROWS, 1, 12).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_triggers_skew_join_where_plain_join_does_not(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    plain_join_df = (
        skewed.join(counts_df, "key").groupBy("key").agg(F.sum("id"), F.max("count"))
    )
    lookup_join_df = (
        lookup(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    assert "skew=true" not in final_plan(plain_join_df)
    assert "skew=true" in final_plan(lookup_join_df)
    assert_rows_equal(lookup_join_df, plain_join_df.collect())


def test_first_per_key_applies_partial_group_limit_before_shuffle(skewed):
    plan = final_plan(first_per_key(skewed, ["key"], ["id"]))
    assert "Partial" in plan.partition("Exchange")[2].partition("WindowGroupLimit")[2]


def test_running_totals_distribute_hot_key_across_tasks(skewed, as_if_large):
    totals_df = number_rows(skewed, ["id"], ["key"], weight="id").filter(
        "running_weight >= 0"
    )
    assert largest_task_share(totals_df) < 0.5


def test_staging_ratings_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in final_plan(
        shaping.ratings(read_table(spark, sample_dir, "raw_ratings")).rows
    )


def test_iterations_shuffle_values_but_not_edges(skewed, as_if_large):
    degrees_df = materialize(skewed.groupBy("key").count())
    with EdgesByEnd(materialize(skewed), "key", shard_edges=500) as edges:
        joined_df = edges.join(degrees_df, "count")
        plan_above_edge_scan = final_plan(joined_df).partition("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_edge_scan
        assert largest_task_share(joined_df) < 0.6
        assert_rows_equal(
            joined_df.select("id", "count"),
            skewed.join(degrees_df, "key").drop("key").collect(),
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        movies_df = drop_incomplete(
            read_table(spark, sample_dir, "raw_movies").select("id", "popularity")
        )
        assert "PushedFilters: [IsNotNull(id), IsNotNull(popularity)]" in final_plan(
            movies_df
        )
        trending_plan = final_plan(weekly_trending_movies(spark, sample_dir))
        assert (
            "LessThan(rated_at,4000000000)" in trending_plan
            and "batch_no" not in trending_plan
        )


def test_materialize_uses_checkpoint_dir_and_release_deletes_only_scratch_files(
    spark, tmp_path
):
    scratch_df = materialize(spark.range(3))
    output_df = write_and_read(spark.range(3), str(tmp_path / "kept"))
    scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
    assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    release_materialized(scratch_df)
    release_materialized(output_df)
    assert not scratch_file.exists()
    assert output_df.count() == 3


def test_cleanup_retains_scratch_files_referenced_only_by_subquery(spark):
    @frees_scratch
    def job():
        return spark.range(1).select(
            materialize(spark.range(3)).agg(F.count("*")).scalar()
        )

    assert_rows_equal(job(), [(3,)])


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
