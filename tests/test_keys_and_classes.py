"""Visit keys, stay classes, children flags and booking dates as column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.dates import nights_between, parse_booking_date
from staylens.functions.stays import (
    decode_children,
    decode_hotel_id,
    decode_stay_type,
    encode_visit_key,
    stay_label,
)
from staylens.operators.classify import with_visit_key


def decode(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(
        "k",
        decode_hotel_id("k").alias("hotel_id"),
        decode_stay_type("k").alias("visit_type"),
        decode_children("k").alias("children"),
    ).collect()
    return {r["k"]: (r["hotel_id"], r["visit_type"], r["children"]) for r in rows}


def test_decoders_on_sample_keys(spark):
    d = decode(spark, ["1254130450434_0_0", "3109556322314_1_1", None, "uuu_2_0", "uuu_3_0", "uuu_5_0", "w", "12"])
    assert d["1254130450434_0_0"] == ("1254130450434", "short stay", "no children")
    assert d["3109556322314_1_1"][1:] == ("standard stay", "with children")
    assert d[None][2] == "-"
    assert d["uuu_2_0"][1] == "standard extended stay"
    assert d["uuu_3_0"][1] == "long stay"
    assert d["uuu_5_0"][1] == "incorrect stay"
    assert d["w"][1] == "-"
    assert d["12"][0] == "-"


@pytest.mark.parametrize(
    "key, expected",
    [
        (None, ("-", "-", "-")),
        ("", ("-", "-", "-")),
        ("0_1", ("-", "short stay", "with children")),
        ("_0_0", ("", "short stay", "no children")),
        ("7_4_2", ("7", "-", "-")),
        ("a_b_3_1", ("a_b", "long stay", "with children")),
        ("12301", ("1", "long stay", "with children")),
        ("null_5_0", ("null", "incorrect stay", "no children")),
        ("ü_1_0", ("ü", "standard stay", "no children")),
    ],
)
def test_decoders_are_positional(spark, key, expected):
    assert decode(spark, [key])[key] == expected


# Made-up bookings for the test, malformed dates included on purpose.
BOUNDARIES = [
    # hotel, check-in, check-out, children, expected key
    (7, "2017-01-01", "2016-12-31", 0, "7_5_0"),
    (7, "2017-01-01", "2017-01-01", 0, "7_0_0"),
    (7, "2017-01-01", "2017-01-03", 1, "7_0_1"),
    (7, "2017-01-01", "2017-01-04", 3, "7_1_1"),
    (7, "2017-01-01", "2017-01-08", None, "7_1_0"),
    (7, "2017-01-01", "2017-01-09", -1, "7_2_0"),
    (7, "2017-01-01", "2017-01-15", 0, "7_2_0"),
    (7, "2017-01-01", "2017-01-16", 0, "7_3_0"),
    (7, "2017-01-01", "2017-01-29", 0, "7_3_0"),
    (7, "2017-01-01", "2017-01-30", 0, "7_5_0"),
    (7, "2016-02-27", "2016-03-01", 0, "7_1_0"),
    (7, "2017-02-26", "2017-02-30", 0, "7_0_0"),
    (7, None, "2017-01-02", 0, "7_5_0"),
    (7, "junk", None, 0, "7_5_0"),
    (None, "2017-01-01", "2017-01-02", 0, "null_0_0"),
    (7, "2017-2-3", "2017-02-04", 0, "7_5_0"),
    (7, "", "2017-02-04", 0, "7_5_0"),
    (7, "2017-02-01", "2017-02-32", 0, "7_5_0"),
    (7, " 2017-02-01", "2017-02-02", 0, "7_5_0"),
    (7, "2017/02/01", "2017-02-02", 0, "7_5_0"),
    (7, "2017-02-01\n", "2017-02-02", 0, "7_5_0"),
    (7, "2017-13-01", "2017-02-02", 0, "7_5_0"),
]


def test_classification_boundaries(spark):
    df = spark.createDataFrame(
        [(i, *row[:4]) for i, row in enumerate(BOUNDARIES)],
        "id long, hotel_id long, srch_ci string, srch_co string, srch_children_cnt int",
    )
    got = {r["id"]: r["hotelKey"] for r in with_visit_key(df).collect()}
    assert [got[i] for i in range(len(BOUNDARIES))] == [row[4] for row in BOUNDARIES]


def test_dates_clamp_to_month_end_and_count_leap_days(spark):
    df = spark.createDataFrame(
        [("2017-02-30", "2017-03-01"), ("2016-02-31", "2016-03-01"), ("2016-04-31", "2016-05-01"),
         ("2016-02-28", "2016-03-01"), ("2016-12-31", "2017-01-01")],
        "ci string, co string",
    )
    rows = df.select(parse_booking_date("ci").alias("d"), nights_between("ci", "co").alias("n")).collect()
    assert [r["d"] for r in rows] == [
        dt.date(2017, 2, 28), dt.date(2016, 2, 29), dt.date(2016, 4, 30), dt.date(2016, 2, 28), dt.date(2016, 12, 31)
    ]
    assert [r["n"] for r in rows] == [1, 1, 1, 2, 1]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62)),
            st.sampled_from(["0", "1", "2", "3", "5"]),
            st.sampled_from(["0", "1"]),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, "hotel_id long, stay_code string, children_flag string")
    k = encode_visit_key("hotel_id", "stay_code", "children_flag")
    out = df.select(
        F.coalesce(F.col("hotel_id").cast("string"), F.lit("null")).alias("h"),
        stay_label("stay_code").alias("label"),
        F.when(F.col("children_flag") == "1", "with children").otherwise("no children").alias("kids"),
        decode_hotel_id(k).alias("dh"),
        decode_stay_type(k).alias("dl"),
        decode_children(k).alias("dk"),
    ).collect()
    for r in out:
        assert (r["dh"], r["dl"], r["dk"]) == (r["h"], r["label"], r["kids"])


def test_strict_mode_fails_on_invalid_dates_only_when_both_are_present(spark):
    from pyspark.errors import PySparkException

    # made-up bookings with deliberately malformed dates
    from staylens.operators.classify import with_stay_class

    schema = "id long, hotel_id long, srch_ci string, srch_co string, srch_children_cnt int"
    fine = spark.createDataFrame(
        [(1, 7, "2017-01-01", "2017-01-03", 0), (2, 7, None, "2017-2-3", 0), (3, 7, "junk", None, 0)], schema
    )
    assert [r["stay_code"] for r in with_stay_class(fine, strict=True).orderBy("id").collect()] == ["0", "5", "5"]
    bad = spark.createDataFrame([(4, 7, "2017-2-3", "2017-02-04", 0)], schema)
    with pytest.raises(PySparkException, match="invalid booking date"):
        with_stay_class(bad, strict=True).collect()
    assert with_stay_class(bad).first()["stay_code"] == "5"


def test_date_validity(spark):
    from staylens.functions.dates import is_invalid_date_text, is_valid_date_text

    # made-up date texts, most of them deliberately malformed
    texts = ["2017-01-31", "2017-02-31", "2017-2-3", " 2017-01-01", "2017/01/01", "", "2017-00-10", "2017-01-32", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_valid_date_text("t").alias("ok"), is_invalid_date_text("t").alias("bad")).collect()
    assert [r["ok"] for r in rows] == [True, True, False, False, False, False, False, False, None]
    assert [r["bad"] for r in rows] == [False, False, True, True, True, True, True, True, False]


def test_year_zero_is_a_proleptic_leap_year(spark):
    df = spark.createDataFrame([("0000-02-30", "0000-03-01")], "ci string, co string")
    r = df.select(parse_booking_date("ci").cast("string").alias("d"), nights_between("ci", "co").alias("n")).first()
    assert (r["d"], r["n"]) == ("0000-02-29", 1)
