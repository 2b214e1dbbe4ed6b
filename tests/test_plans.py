"""Physical plans: pushed filters, partition pruning, pruned columns, no Python, bounded shuffles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from staylens import jobs
from staylens.operators.classify import project_bookings
from staylens.plans.seed import historical_seed
from staylens.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return sum(1 for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_seed_pushes_year_and_temperature_into_the_scans(spark, root):
    plan = plan_text(historical_seed(read_table(spark, root, "bookings"), read_table(spark, root, "hotel_weather")))
    assert "EqualTo(year_in,2016)" in plan
    assert "GreaterThan(avg_tmpr_c,0.0)" in plan
    # only the five booking columns the seed needs are read
    assert "ReadSchema: struct<srch_ci:string,srch_co:string,srch_children_cnt:int,hotel_id:bigint,year_in:int>" in plan


def test_landed_file_suffix_is_pushed_down(spark, root):
    plan = plan_text(jobs.popular_stay_types(spark, root))
    assert "StringEndsWith(file_name,c000)" in plan


def test_history_year_prunes_partitions(spark, root, scratch):
    path = os.path.join(scratch, "bookings_by_year")
    read_table(spark, root, "bookings").write.partitionBy("year_in").parquet(path)
    seed = historical_seed(spark.read.parquet(path), read_table(spark, root, "hotel_weather"))
    plan = plan_text(seed)
    assert "PartitionFilters: [isnotnull(year_in" in plan and "(year_in#" in plan
    want = {tuple(r) for r in jobs.historical_seed(spark, root).collect()}
    assert {tuple(r) for r in seed.collect()} == want


def test_seed_join_reuses_the_aggregate_partitioning(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seed = historical_seed(read_table(spark, root, "bookings"), read_table(spark, root, "hotel_weather"))
        # bookings per hotel-day, warm weather per hotel-day, final per hotel: no exchange for the join
        assert exchanges(seed) == 3
        assert "SortMergeJoin" in plan_text(seed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    ["popular_stay_types", "visit_counts", "stay_length_stats", "seed_coverage_by_hotel", "latest_count_per_key",
     "stay_ranking_report", "invalid_booking_dates", "repeated_booking_ids", "approx_stay_length_quantiles",
     "booking_weather_join", "decode_visit_keys", "malformed_count_messages"],
)
def test_no_python_and_no_cartesian_product(spark, root, name):
    plan = plan_text(getattr(jobs, name)(spark, root))
    assert "Python" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_projection_takes_columns_by_name_in_either_layout(spark, root):
    hist = project_bookings(read_table(spark, root, "bookings"))
    feed = project_bookings(read_table(spark, root, "booking_feed"))
    assert hist.columns == feed.columns == ["id", "hotel_id", "srch_children_cnt", "srch_ci", "srch_co"]
    assert feed.count() == read_table(spark, root, "booking_feed").count()
    assert feed.where(F.col("srch_ci").startswith(" ")).count() == read_table(spark, root, "booking_feed").where(
        F.col("srch_ci").startswith(" ")
    ).count()


def test_popular_stay_types_ranks_without_another_shuffle(spark, root, scratch):
    from staylens.plans.popular import popular_stay_types

    jobs.seed_by_hotel(spark, root).write.parquet(f"{scratch}/seed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = popular_stay_types(spark.read.parquet(f"{scratch}/seed"), read_table(spark, root, "booking_feed"))
        text = plan_text(df)
        # stream per hotel, the stored seed to meet it, display sort: the window adds none
        assert sum(1 for line in text.splitlines() if "Exchange" in line and "Broadcast" not in line) == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["nightly_occupancy", "busiest_nights"])
def test_dates_are_parsed_once_per_booking(spark, root, name):
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4  # two dates of two tables


@pytest.mark.parametrize("name", ["busiest_nights", "nightly_occupancy", "booking_pace", "stay_type_rank_changes"])
def test_bookings_are_sorted_once_to_merge_copies(spark, root, name):
    assert plan_text(getattr(jobs, name)(spark, root)).count("Sort [id#") == 2  # one for each table


def batch_plan(handler, updates) -> str:
    """The plan of what ``handler(sink)`` writes for one micro-batch."""
    plans = []
    handler(lambda rows, batch_id: plans.append(plan_text(rows)))(updates, 0)
    return plans[0]


def test_micro_batches_do_not_collect_the_median_history(spark):
    from staylens.streaming.medians import MedianPublisher, nights_sketches

    stays = spark.range(1).selectExpr("id as hotel_id", "'2016-03-01' as srch_ci", "'2016-03-02' as srch_co", "cast(id as int) as srch_children_cnt")
    plan = batch_plan(lambda sink: MedianPublisher(nights_sketches(stays), sink), nights_sketches(stays))
    assert "Broadcast" not in plan
