"""The command line runs batch jobs by name."""

from __future__ import annotations

import os

from helpers import data_dir
from staylens.__main__ import batch_jobs, main


def test_every_batch_job_is_offered():
    names = set(batch_jobs())
    assert {"popular_stay_types", "historical_seed", "visit_results_job", "late_landed_files"} <= names
    assert "stored_seed" not in names


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "popular")
    main(["run", "popular_stay_types", "--root", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 191


def test_stream_drains_landed_files(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from staylens.operators.messages import latest_count_per_key

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # a made-up landed booking file
    pq.write_table(
        pa.table({"id": [1, 2], "user_id": [5, 6], "srch_ci": ["2017-05-01", "2017-05-01"],
                  "srch_co": ["2017-05-02", "2017-05-09"], "srch_adults_cnt": [2, 2],
                  "srch_children_cnt": [0, 1], "hotel_id": [1100901237801, 1100901237801]},
                 schema=pa.schema([("id", pa.int64()), ("user_id", pa.int32()), ("srch_ci", pa.string()),
                                   ("srch_co", pa.string()), ("srch_adults_cnt", pa.int32()),
                                   ("srch_children_cnt", pa.int32()), ("hotel_id", pa.int64())])),
        os.path.join(landing, "part-00000.c000"),
    )
    messages = os.path.join(scratch, "messages")
    main(["stream", "--root", data_dir("sf0.001"), "--landing", landing, "--checkpoint", os.path.join(scratch, "cp"),
          "--messages", messages, "--drain", "--state-partitions", "2"])
    got = {r["hotelKey"]: r["count"] for r in latest_count_per_key(spark.read.parquet(messages), "count").collect()}
    assert set(got) == {"1100901237801_0_0", "1100901237801_2_1"}
    assert all(v >= 1 for v in got.values())
