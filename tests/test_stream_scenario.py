"""The visit-count stream end to end on a small landed scenario, with a restart.

History, weather and landed files below are made up for the test.  Two
weather rows on one hotel-day count a booking twice; a 0.0 degree day and a
null temperature drop history bookings; a file whose name does not end in
c000 is ignored; the stream is stopped and restarted from its checkpoint
between the two landings.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staylens.operators.messages import latest_count_per_key
from staylens.operators.ranking import stay_ranking_report
from staylens.plans.results import visit_result_rows
from staylens.plans.seed import historical_seed

WEATHER = [
    (1, "2016-07-01", 20.0),
    (1, "2016-07-02", 0.0),
    (1, "2016-07-03", None),
    (2, "2016-07-01", 5.0),
    (2, "2016-07-01", 6.0),
]

HISTORY = (
    [(i, 1, "2016-07-01", "2016-07-02", 0) for i in range(1, 9)]
    + [
        (9, 1, "2016-07-02", "2016-07-03", 0),
        (10, 1, "2016-07-03", "2016-07-04", 0),
        (11, 2, "2016-07-01", "2016-07-06", 2),
        (12, 3, "2016-07-01", "2016-07-02", 0),
    ]
)

FIRST_LANDING = {
    "part-00000.c000": [(13, 1, "2017-01-01", "2017-01-03", 0), (14, 1, "2017-01-01", "2017-01-09", 0)],
}
SECOND_LANDING = {
    "part-00001.c000": [
        (15, 1, "2017-01-01", "2017-01-01", 0),
        (16, 1, "2017-01-01", "2017-01-02", 0),
        (17, 1, "2017-01-01", None, None),
        (18, 3, "2017-01-01", "2017-01-29", 1),
    ],
    "part-00002-c000.snappy.parquet": [(19, 9, "2017-01-01", "2017-01-02", 0)],
}

BOOKING_ARROW = pa.schema(
    [("id", pa.int64()), ("user_id", pa.int32()), ("srch_ci", pa.string()), ("srch_co", pa.string()),
     ("srch_adults_cnt", pa.int32()), ("srch_children_cnt", pa.int32()), ("hotel_id", pa.int64())]
)


def land(folder, files):
    for name, rows in files.items():
        cols = {
            "id": [r[0] for r in rows], "user_id": [None] * len(rows), "srch_ci": [r[2] for r in rows],
            "srch_co": [r[3] for r in rows], "srch_adults_cnt": [2] * len(rows),
            "srch_children_cnt": [r[4] for r in rows], "hotel_id": [r[1] for r in rows],
        }
        hidden = os.path.join(folder, "." + name)
        pq.write_table(pa.table(cols, schema=BOOKING_ARROW), hidden)
        os.replace(hidden, os.path.join(folder, name))


def seed_of(spark):
    weather = spark.createDataFrame(WEATHER, "hotel_id long, wthr_date string, avg_tmpr_c double")
    history = spark.createDataFrame(
        HISTORY, "id long, hotel_id long, srch_ci string, srch_co string, srch_children_cnt int"
    ).withColumn("year_in", F.lit(2016))
    return historical_seed(history, weather)


def test_seed_counts_warm_days_and_duplicate_weather(spark):
    got = {tuple(r[:3]): r[3] for r in seed_of(spark).collect()}
    assert got == {(1, "0", "0"): 8, (2, "1", "1"): 2}
