"""Generated inputs checked against plain-Python statements of the same rules.

Each example is a batch of values evaluated in one Spark job.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.functions.dates import nights_between, parse_booking_date
from staylens.functions.stays import decode_children, decode_hotel_id, decode_stay_type
from staylens.sources.jsonlines import parse_booking_lines

EXACT_DATE = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])")


def python_date(text):
    if text is None or not EXACT_DATE.fullmatch(text):
        return None
    y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    if y == 0:
        return YEAR_ZERO
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


# Year 0000 is a valid proleptic year for Spark but not for Python's datetime.
YEAR_ZERO = object()


digits = st.text("0123456789", min_size=1, max_size=3)
date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 33)),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, digits, digits),
    st.builds(lambda a, sep: a.replace("-", sep), st.just("2017-02-28"), st.sampled_from(["/", " ", "", "--"])),
    st.text(max_size=12),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(date_like, date_like), min_size=1, max_size=60))
def test_dates_and_nights_match_the_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "ci string, co string")
    # dates come back as text: Python cannot hold year 0, which Spark reads as a proleptic year
    rows = df.select(
        "ci", "co", parse_booking_date("ci").cast("string").alias("d"), nights_between("ci", "co").alias("n")
    ).collect()
    for r in rows:
        want_d = python_date(r["ci"])
        other = python_date(r["co"])
        if YEAR_ZERO in (want_d, other):
            continue
        assert r["d"] == (want_d.isoformat() if want_d else None), r
        want_n = (other - want_d).days if want_d and other else None
        assert r["n"] == want_n, r


json_value = st.one_of(
    st.integers(-(2**40), 2**40),
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.builds(str, st.integers(-(2**40), 2**40)),
    st.none(),
    st.booleans(),
    st.lists(st.integers(), max_size=2),
)
FIELDS = ["id", "user_id", "srch_ci", "srch_co", "srch_adults_cnt", "srch_children_cnt", "hotel_id"]
INT_RANGE = {"id": 2**63, "hotel_id": 2**63, "user_id": 2**31, "srch_adults_cnt": 2**31, "srch_children_cnt": 2**31}


def python_field(doc, name):
    if name not in doc:
        return None
    v = doc[name]
    if name in ("srch_ci", "srch_co"):
        return v if isinstance(v, str) else None
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
    else:
        return None
    limit = INT_RANGE[name]
    return n if -limit <= n < limit else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(FIELDS + ["notes"]), json_value, max_size=8), min_size=1, max_size=40))
def test_json_fields_match_the_rule(spark, docs):
    lines = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r["line_id"]: r for r in parse_booking_lines(df).collect()}
    assert sorted(got) == list(range(len(docs)))
    for i, d in enumerate(docs):
        for name in FIELDS:
            want = python_field(d, name)
            assert got[i][name] == want, (d, name, got[i][name])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789_abü", max_size=9)), min_size=1, max_size=60))
def test_key_decoders_match_the_rule(spark, keys):
    labels = {"0": "short stay", "1": "standard stay", "2": "standard extended stay", "3": "long stay", "5": "incorrect stay"}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", decode_hotel_id("k").alias("h"), decode_stay_type("k").alias("t"), decode_children("k").alias("c")).collect()
    for r in rows:
        k = r["k"]
        assert r["h"] == (k[:-4] if k is not None and len(k) >= 4 else "-")
        assert r["t"] == (labels.get(k[-3], "-") if k is not None and len(k) >= 3 else "-")
        assert r["c"] == ({"0": "no children", "1": "with children"}.get(k[-1], "-") if k else "-")
