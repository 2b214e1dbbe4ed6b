"""The results table: append, overwrite and per-group merge, including reruns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from helpers import data_dir
from staylens import jobs
from staylens.plans.results import merge_results
from staylens.streaming.results import ResultsMerger, create_current_results, current_results


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_prefers_new_rows_and_keeps_old_groups(spark):
    schema = "hotel_id string, visit_type string, children string, vCounts long"
    # made-up results rows
    old = spark.createDataFrame(
        [("1", "short stay", "no children", 5), ("1", "short stay", "no children", 7),
         ("2", "long stay", "with children", None), ("3", "long stay", "-", None), ("3", "long stay", "-", 4)],
        schema,
    )
    new = spark.createDataFrame([("1", "short stay", "no children", 6), ("4", "-", "-", 1)], schema)
    got = {tuple(r[:3]): r[3] for r in merge_results(old, new).collect()}
    assert got == {
        ("1", "short stay", "no children"): 6,
        ("2", "long stay", "with children"): None,
        ("3", "long stay", "-"): 4,
        ("4", "-", "-"): 1,
    }


def test_replayed_messages_change_nothing(spark):
    root = data_dir("sf0.001")
    log = spark.read.parquet(f"{root}/count_messages.parquet")
    from staylens.operators.messages import latest_count_per_key

    once = rows(latest_count_per_key(log))
    replayed = rows(latest_count_per_key(log.unionByName(log.withColumn("log_offset", F.col("log_offset") + 10**9))))
    assert once == replayed


def test_merge_keeping_the_larger_count_ignores_stale_replays(spark):
    schema = "hotel_id string, visit_type string, children string, vCounts long"
    # made-up counts: a stale replay (9) arrives after the table already holds 11
    old = spark.createDataFrame([("1", "short stay", "no children", 11), ("2", "long stay", "-", None)], schema)
    new = spark.createDataFrame([("1", "short stay", "no children", 9), ("2", "long stay", "-", 3)], schema)
    got = {r[0]: r[3] for r in merge_results(old, new, keep_larger=True).collect()}
    assert got == {"1": 11, "2": 3}
    assert {r[0]: r[3] for r in merge_results(old, new).collect()} == {"1": 9, "2": 3}


def test_runs_without_a_table_append_to_one(spark):
    root = data_dir("odd")
    sizes = lambda: {t.name: spark.table(t.name).count() for t in spark.catalog.listTables() if t.name.startswith("visit_results_of_")}
    n = jobs.visit_results_job(spark, root).count()
    before = sizes()
    jobs.visit_results_job(spark, root)
    assert sizes().keys() == before.keys()
    assert [size - before[name] for name, size in sizes().items() if size != before[name]] == [n]


def _files(folder):
    """The data files of each part of a table."""
    parts = [part for part in os.listdir(folder) if part.startswith("part=")]
    return {part: sorted(f for f in os.listdir(os.path.join(folder, part)) if f.endswith(".parquet")) for part in parts}


def _message(hotel, count):
    return (f'{{"count":"{count}","hotelKey":"{hotel}_0_0"}}',)


def test_a_micro_batch_rewrites_only_the_parts_whose_counts_rose(spark, scratch):
    schema, name, folder = "hotel_id string, visit_type string, children string, vCounts long", f"parts_{uuid.uuid4().hex[:8]}", f"{scratch}/parts"
    # made-up results rows, one group twice
    rows_before = [(str(h), "short stay", "no children", 5) for h in range(40)] + [("7", "short stay", "no children", 3)]
    create_current_results(spark, name, folder, spark.createDataFrame(rows_before, schema), parts=8)
    before, merge = _files(folder), ResultsMerger(name, f"{scratch}/work")
    assert current_results(spark, name).count() == 40

    merge(spark.createDataFrame([_message(3, 9), _message(4, 5), _message(5, 2)], "value string"), 0)
    after = _files(folder)
    assert len([part for part in before if before[part] != after[part]]) == 1
    assert all(len(files) == 1 for files in after.values())
    counts = {r.hotel_id: r.vCounts for r in current_results(spark, name).collect()}
    assert counts == {str(h): 9 if h == 3 else 5 for h in range(40)}

    merge(spark.createDataFrame([_message(99, 1)], "value string"), 1)
    assert current_results(spark, name).count() == 41
    assert os.listdir(f"{scratch}/work") == []


def test_a_repeated_micro_batch_restores_parts_that_were_being_replaced(spark, scratch, monkeypatch):
    schema, name, folder = "hotel_id string, visit_type string, children string, vCounts long", f"parts_{uuid.uuid4().hex[:8]}", f"{scratch}/parts"
    # made-up results rows
    create_current_results(spark, name, folder, spark.createDataFrame([("1", "short stay", "no children", 5), ("2", "short stay", "no children", 6)], schema), parts=1)
    messages = spark.createDataFrame([_message(1, 9)], "value string")
    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.readwriter.DataFrameWriter.insertInto", lambda *a, **b: 1 / 0)
        try:
            ResultsMerger(name, f"{scratch}/work")(messages, 0)
        except ZeroDivisionError:
            pass
    spark.sql(f"ALTER TABLE {name} DROP PARTITION (part = 0)")  # as a stop between removal and replacement leaves it
    ResultsMerger(name, f"{scratch}/work")(messages, 0)
    assert {r.hotel_id: r.vCounts for r in current_results(spark, name).collect()} == {"1": 9, "2": 6}
