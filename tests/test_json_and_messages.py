"""JSON booking lines and count messages with dirty values.

The lines and messages below are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.operators.messages import decode_count_messages, malformed_count_messages, usable_counts
from staylens.sources.jsonlines import parse_booking_lines, unparsable_booking_lines

LINES = [
    (1, '{"id": 5, "user_id": "12", "srch_ci": "2017-01-01", "srch_co": " 2017-01-02", '
        '"srch_adults_cnt": 2, "srch_children_cnt": "two", "hotel_id": "1000000000019"}'),
    (2, '{"hotel_id": 7, "srch_children_cnt": 1.0, "srch_ci": 20170101, "notes": "caf\\u00e9 über", "id": -3}'),
    (3, '{"id": "99999999999999999999", "user_id": 3000000000, "srch_adults_cnt": "-2", "srch_co": null}'),
    (4, '{"id": 1, "srch_ci": "x"'),
    (5, ""),
    (6, "null"),
    (7, "{'id': 1}"),
    (8, "[1, 2]"),
    (9, '  {"srch_children_cnt": "", "srch_ci": "日本"}'),
]


def test_booking_lines_parse_field_by_field(spark):
    df = spark.createDataFrame(LINES, "line_id long, value string").withColumn("source_file", F.lit("f.json"))
    got = {r["line_id"]: r.asDict() for r in parse_booking_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert got[1] == {"line_id": 1, "id": 5, "user_id": 12, "srch_ci": "2017-01-01", "srch_co": " 2017-01-02",
                      "srch_adults_cnt": 2, "srch_children_cnt": None, "hotel_id": 1000000000019}
    assert (got[2]["hotel_id"], got[2]["srch_children_cnt"], got[2]["srch_ci"], got[2]["id"]) == (7, None, None, -3)
    assert (got[3]["id"], got[3]["user_id"], got[3]["srch_adults_cnt"], got[3]["srch_co"]) == (None, None, -2, None)
    assert (got[9]["srch_children_cnt"], got[9]["srch_ci"]) == (None, "日本")
    bad = sorted(r["line_id"] for r in unparsable_booking_lines(df).collect())
    assert bad == [4, 5, 6, 7, 8]


MESSAGES = [
    (0, 1, '{"count":"9", "hotelKey":"1_0_0"}'),
    (0, 2, '{"count":"11","hotelKey":"1_0_0"}'),
    (0, 3, '{"count":12,"hotelKey":"1_0_0"}'),
    (0, 4, '{"count":"", "hotelKey":"2_0_0"}'),
    (0, 5, '{"count":"n/a", "hotelKey":"2_0_0"}'),
    (0, 6, '{"count":"272"}'),
    (0, 7, '{"count":"392", "hotelKey":"1101500124'),
    (0, 8, "null"),
    (0, 9, '{"count":"5", "hotelKey":null}'),
    (0, 10, '{"count":"-4", "hotelKey":"3_1_1"}'),
    (1, 1, '{"count":"1.0", "hotelKey":"3_1_1"}'),
    (1, 2, '{"count":"7", "hotelKey":"null_5_0"}'),
    (1, 3, None),
]


def messages(spark):
    return spark.createDataFrame(MESSAGES, "log_partition int, log_offset long, value string")


def test_usable_counts_are_numeric(spark):
    got = sorted(tuple(r) for r in usable_counts(messages(spark)).collect())
    assert got == [("1_0_0", 9), ("1_0_0", 11), ("1_0_0", 12), ("null_5_0", 7)]


def test_quarantine_reasons_in_order(spark):
    got = {(r["log_partition"], r["log_offset"]): r["reason"] for r in malformed_count_messages(messages(spark)).collect()}
    assert got == {
        (0, 4): "bad_count", (0, 5): "bad_count", (0, 6): "no_key", (0, 7): "not_json", (0, 8): "not_json",
        (0, 9): "no_key", (0, 10): "bad_count", (1, 1): "bad_count", (1, 3): "not_json",
    }


def test_decoded_messages_keep_objects_only(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in decode_count_messages(messages(spark)).collect()}
    assert (0, 7) not in got and (0, 8) not in got and (1, 3) not in got
    assert got[(0, 4)] == (None, "2_0_0")
    assert got[(0, 6)] == (272, None)
    assert got[(0, 3)] == (12, "1_0_0")


def test_booking_lines_parse_on_a_stream(spark, scratch):
    import os

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    # made-up JSON booking lines, including one that is not JSON
    with open(os.path.join(folder, "bookings-0001.json"), "w") as f:
        f.write('{"id": 1, "hotel_id": 7, "srch_ci": "2017-01-01", "srch_co": "2017-01-04", "srch_children_cnt": "1"}\n')
        f.write('{"id": 2, "hotel_id": "8", "srch_ci": "2017-01-01"\n')
    with open(os.path.join(folder, "bookings-0002.json"), "w") as f:
        f.write('{"srch_co": "2017-02-02", "id": "3", "user_id": 5, "srch_ci": "2017-02-01"}\n')
    lines = spark.readStream.text(folder)
    out = os.path.join(scratch, "parsed")
    q = (
        parse_booking_lines(lines, carry=())
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch, "cp"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, None, "2017-01-01", "2017-01-04", None, 1, 7), (3, 5, "2017-02-01", "2017-02-02", None, None, None)]
