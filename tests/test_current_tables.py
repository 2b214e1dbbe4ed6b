"""Jobs follow their tables; a stream keeps the seed it started with."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens import jobs
from staylens.functions.jsonfields import parse_json_object
from staylens.operators.messages import latest_count_per_key
from staylens.operators.validation import relanded_files
from staylens.workspace import slug


def _total(seed):
    return seed.agg(F.sum("bookings")).first()[0]


def test_seed_follows_the_history_and_stays_with_its_checkpoint(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bookings = spark.read.parquet(f"{source}/bookings.parquet")
    spark.read.parquet(f"{source}/hotel_weather.parquet").write.parquet(f"{scratch}/hotel_weather.parquet")
    bookings.write.parquet(f"{scratch}/bookings.parquet")
    before = _total(jobs.historical_seed(spark, scratch))
    assert _total(jobs.stored_seed(spark, scratch, f"{scratch}/one")) == before
    bookings.write.mode("append").parquet(f"{scratch}/bookings.parquet")
    assert _total(jobs.historical_seed(spark, scratch)) == 2 * before
    assert _total(jobs.stored_seed(spark, scratch, f"{scratch}/one")) == before
    assert _total(jobs.stored_seed(spark, scratch, f"{scratch}/two")) == 2 * before


def test_different_roots_have_different_names():
    assert len({slug("a_b"), slug("a/b"), slug("/a/b"), slug("")}) == 4


def test_only_whole_json_objects_parse(spark):
    """The broken texts are made up for the test."""
    broken = ['{"a":1} junk', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1}] {', "", "null", "[1]", "{'a':1}", '{"a":1']
    whole = ['{"a":1}', ' \n{"a":{"b":[1]}} \t', "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(broken + whole)], "i int, t string")
    found = rows.where(parse_json_object("t").isNotNull()).select("i").collect()
    assert sorted(r.i for r in found) == [*range(len(broken), len(broken + whole))]


def test_each_message_is_parsed_once(spark):
    messages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "count_messages.parquet"))
    plan = latest_count_per_key(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") <= 2


def test_files_that_differ_in_nulls_are_not_copies(spark):
    rows = [("f1", "2017-01-01", None, "x", "2017-01-01"), ("f2", "2017-01-02", "x", None, "2017-01-01")]
    feed = spark.createDataFrame(rows, "file_name string, landed_at string, srch_ci string, srch_co string, date_time string")
    assert relanded_files(feed).count() == 0
