"""Loading a finished year into the partitioned history."""

from __future__ import annotations

import os

from helpers import data_dir
from staylens import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_other_years_stay_and_a_second_load_changes_nothing(spark, scratch):
    root, history = data_dir("odd"), f"{scratch}/history"
    old = spark.read.parquet(f"{root}/bookings.parquet").select("id", "user_id", "srch_ci", "srch_co", "srch_adults_cnt", "srch_children_cnt", "hotel_id", "year_in")
    old.write.partitionBy("year_in").parquet(history)
    files = lambda: sorted(os.listdir(f"{history}/year_in=2016"))
    before = files()
    once = _rows(jobs.history_year_load(spark, root, target=history))
    assert _rows(jobs.history_year_load(spark, root, target=history)) == once
    assert files() == before
    assert spark.read.parquet(history).count() == old.count() + len(once)
    assert len({r[0] for r in once}) == len(once)
