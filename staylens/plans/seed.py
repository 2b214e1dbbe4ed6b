"""The history seed: warm-day bookings of one year counted per visit key.

A history booking counts once for every weather row of its hotel on its
check-in day whose mean temperature is above the threshold (two weather
rows for one hotel-day count it twice; none drops it).  Both sides are
reduced before they meet:

* bookings become one row per (hotel, check-in day) holding ten counters,
  one per stay class and children flag, combined map-side so a hot hotel
  sends one partial row per task and day;
* warm weather becomes one row per (hotel, day) with its row count ``k``.

The two reduced sides are hash-partitioned on the same keys, so the join
needs no further exchange, and every counter is multiplied by ``k``.  The
join input is bounded by hotels x days instead of by bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import nights_sql
from staylens.functions.stays import (
    CHILDREN_FLAGS,
    STAY_CODES,
    VISIT_KEY_COLUMNS,
    children_flag_sql,
    stay_code,
    stay_code_sql,
)
from staylens.operators.classify import with_children_flag, with_nights, with_stay_class
from staylens.operators.summaries import constant_summary, finish_summary
from staylens.operators.weather import DEFAULT_THRESHOLD_C, warm_days
from staylens.sources.tables import bookings_of_year

# The history year that seeds the running counts.
DEFAULT_SEED_YEAR = 2016

CLASS_COLUMNS = tuple(f"n_{code}_{flag}" for code in STAY_CODES for flag in CHILDREN_FLAGS)


def class_counters() -> list:
    code, flag = F.col("stay_code"), F.col("children_flag")
    return [
        F.count_if((code == c) & (flag == f)).alias(f"n_{c}_{f}")
        for c in STAY_CODES
        for f in CHILDREN_FLAGS
    ]


def unpivot_classes(df: DataFrame, keys, counters=CLASS_COLUMNS, name: str = "bookings") -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(col.split("_")[1]).alias("stay_code"),
                F.lit(col.split("_")[2]).alias("children_flag"),
                F.col(col).alias(name),
            )
            for col in counters
        ]
    )
    return df.select(*keys, F.inline(entries)).where(F.col(name) > 0)


def hotel_class_counts(bookings: DataFrame) -> DataFrame:
    """Bookings per hotel (a null hotel is a row of its own) with one counter per class and flag."""
    b = bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt")
    return with_stay_class(b).groupBy("hotel_id").agg(*class_counters())


def pivot_by_hotel(rows: DataFrame, count_col: str = "bookings") -> DataFrame:
    """Per-key counts turned into one row per hotel with one counter per class and flag."""
    code, flag, n = F.col("stay_code"), F.col("children_flag"), F.col(count_col)
    return rows.groupBy("hotel_id").agg(
        *[
            F.sum(F.when((code == c) & (flag == f), n).otherwise(F.lit(0))).alias(f"n_{c}_{f}")
            for c in STAY_CODES
            for f in CHILDREN_FLAGS
        ]
    )


def hotel_day_class_counts(bookings: DataFrame) -> DataFrame:
    """Bookings per (hotel_id, srch_ci) with one counter per stay class and children flag.

    Rows without a hotel or check-in are dropped: they can never meet weather.
    """
    b = bookings.select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt").where(
        F.col("hotel_id").isNotNull() & F.col("srch_ci").isNotNull()
    )
    return with_stay_class(b).groupBy("hotel_id", "srch_ci").agg(*class_counters())


def warm_day_multiplicity(weather: DataFrame, threshold: float = DEFAULT_THRESHOLD_C) -> DataFrame:
    """Warm weather rows per (hotel_id, srch_ci), named ``k``; the day text is the join key."""
    return (
        warm_days(weather.select("hotel_id", "wthr_date", "avg_tmpr_c"), threshold)
        .groupBy("hotel_id", "wthr_date")
        .agg(F.count(F.lit(1)).alias("k"))
        .withColumnRenamed("wthr_date", "srch_ci")
    )


def historical_seed_by_hotel(
    bookings: DataFrame,
    weather: DataFrame,
    year: int = DEFAULT_SEED_YEAR,
    threshold: float = DEFAULT_THRESHOLD_C,
) -> DataFrame:
    """Warm-day history bookings per hotel, one counter per stay class and children flag."""
    days = hotel_day_class_counts(bookings_of_year(bookings, year))
    warm = warm_day_multiplicity(weather, threshold)
    paired = days.join(warm, ["hotel_id", "srch_ci"], "inner")
    return paired.groupBy("hotel_id").agg(*[F.sum(F.col(c) * F.col("k")).alias(c) for c in CLASS_COLUMNS])


def historical_seed(
    bookings: DataFrame,
    weather: DataFrame,
    year: int = DEFAULT_SEED_YEAR,
    threshold: float = DEFAULT_THRESHOLD_C,
) -> DataFrame:
    """Warm-day history bookings per (hotel_id, stay_code, children_flag) as ``bookings``."""
    return seed_rows(historical_seed_by_hotel(bookings, weather, year, threshold))


def seed_rows(by_hotel: DataFrame) -> DataFrame:
    """Per-hotel class counters as one row per visit key with a positive count (no shuffle)."""
    return unpivot_classes(by_hotel, ["hotel_id"])


def seed_stats(seed: DataFrame, value: float = 1.0) -> DataFrame:
    """The seed as the stream's initial summaries: ``n`` observations of ``value`` per key."""
    s = constant_summary("bookings", value)
    return seed.select(*VISIT_KEY_COLUMNS, *finish_summary(s))


def stay_length_stats(
    bookings: DataFrame,
    weather: DataFrame,
    year: int = DEFAULT_SEED_YEAR,
    threshold: float = DEFAULT_THRESHOLD_C,
) -> DataFrame:
    """Nights per visit key over warm-day history pairs: pairs, n, mean, stdev, min, max.

    Bookings are first reduced to counts per (hotel, day, children flag,
    nights); sums of nights and squared nights are kept as exact integers
    (decimal), so the population deviation has no cancellation error and
    partial summaries merge exactly.
    """
    b = bookings_of_year(bookings, year).select("hotel_id", "srch_ci", "srch_co", "srch_children_cnt")
    b = with_nights(with_children_flag(b.where(F.col("hotel_id").isNotNull() & F.col("srch_ci").isNotNull())))
    profile = b.groupBy("hotel_id", "srch_ci", "children_flag", "nights").agg(F.count(F.lit(1)).alias("c"))
    paired = profile.join(warm_day_multiplicity(weather, threshold), ["hotel_id", "srch_ci"], "inner")
    paired = paired.withColumn("stay_code", stay_code("nights"))
    w = (F.col("c") * F.col("k")).cast("decimal(38,0)")
    x = F.col("nights").cast("decimal(38,0)")
    known = F.col("nights").isNotNull()
    agg = paired.groupBy(*VISIT_KEY_COLUMNS).agg(
        F.sum(w).cast("long").alias("pairs"),
        F.sum(F.when(known, w).otherwise(F.lit(0))).cast("long").alias("n"),
        F.sum(F.when(known, w * x)).alias("s1"),
        F.sum(F.when(known, w * x * x)).alias("s2"),
        F.min("nights").cast("double").alias("min"),
        F.max("nights").cast("double").alias("max"),
    )
    n = F.col("n")
    spread = (F.col("s2") * n - F.col("s1") * F.col("s1")).cast("double")
    return agg.select(
        *VISIT_KEY_COLUMNS,
        "pairs",
        "n",
        F.when(n > 0, F.col("s1").cast("double") / n).alias("mean"),
        F.when(n > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / n).alias("stdev"),
        "min",
        "max",
    )


def seed_coverage_by_hotel(
    bookings: DataFrame,
    weather: DataFrame,
    year: int = DEFAULT_SEED_YEAR,
    threshold: float = DEFAULT_THRESHOLD_C,
) -> DataFrame:
    """Per hotel: history bookings, those with weather on check-in, those on a warm day, seed pairs."""
    days = (
        bookings_of_year(bookings, year)
        .groupBy("hotel_id", "srch_ci")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    weather_days = (
        weather.select("hotel_id", "wthr_date", "avg_tmpr_c")
        .groupBy("hotel_id", "wthr_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("avg_tmpr_c") > F.lit(float(threshold))).alias("warm_rows"),
        )
        .withColumnRenamed("wthr_date", "srch_ci")
    )
    joined = days.join(weather_days, ["hotel_id", "srch_ci"], "left")
    n = F.col("n")
    return joined.groupBy("hotel_id").agg(
        F.sum(n).alias("bookings"),
        F.sum(F.when(F.col("rows") > 0, n).otherwise(F.lit(0))).alias("with_weather"),
        F.sum(F.when(F.col("warm_rows") > 0, n).otherwise(F.lit(0))).alias("warm"),
        F.sum(n * F.coalesce(F.col("warm_rows"), F.lit(0))).alias("seed_pairs"),
    )


def history_only_keys(seed: DataFrame, streamed_counts: DataFrame) -> DataFrame:
    """Seed keys that no streamed booking reaches, with their seed count."""
    return seed.join(
        streamed_counts.select(*VISIT_KEY_COLUMNS), list(VISIT_KEY_COLUMNS), "left_anti"
    ).select(*VISIT_KEY_COLUMNS, F.col("bookings").alias("seed_count"))


# The same results as DuckDB SQL over the tables registered under their names (used by the tests).

_CLASSIFIED_SQL = (
    "SELECT *, {stay} AS stay_code, {flag} AS children_flag, {nights} AS nights FROM {table}"
)


def classified_sql(table: str) -> str:
    nights = nights_sql("srch_ci", "srch_co")
    return _CLASSIFIED_SQL.format(
        stay=stay_code_sql(nights), flag=children_flag_sql("srch_children_cnt"), nights=nights, table=table
    )


SEED_PAIRS_SQL = f"""
SELECT b.*, w.avg_tmpr_c
FROM ({classified_sql('bookings')}) b
JOIN hotel_weather w ON b.hotel_id = w.hotel_id AND w.wthr_date = b.srch_ci
WHERE b.year_in = {DEFAULT_SEED_YEAR} AND w.avg_tmpr_c > {DEFAULT_THRESHOLD_C}
"""

HISTORICAL_SEED_SQL = f"""
SELECT hotel_id, stay_code, children_flag, count(*) AS bookings
FROM ({SEED_PAIRS_SQL}) p
GROUP BY hotel_id, stay_code, children_flag
"""

SEED_STATS_SQL = f"""
SELECT hotel_id, stay_code, children_flag, count(*) AS n, avg(1.0::DOUBLE) AS mean,
       stddev_pop(1.0::DOUBLE) AS stdev, min(1.0::DOUBLE) AS min, max(1.0::DOUBLE) AS max
FROM ({SEED_PAIRS_SQL}) p
GROUP BY hotel_id, stay_code, children_flag
"""

STAY_LENGTH_STATS_SQL = f"""
SELECT hotel_id, stay_code, children_flag, count(*) AS pairs, count(nights) AS n,
       avg(nights::DOUBLE) AS mean, stddev_pop(nights::DOUBLE) AS stdev,
       min(nights)::DOUBLE AS min, max(nights)::DOUBLE AS max
FROM ({SEED_PAIRS_SQL}) p
GROUP BY hotel_id, stay_code, children_flag
"""

SEED_COVERAGE_BY_HOTEL_SQL = f"""
SELECT b.hotel_id, count(*) AS bookings,
       count(*) FILTER (WHERE w.rows_ > 0) AS with_weather,
       count(*) FILTER (WHERE w.warm_rows > 0) AS warm,
       coalesce(sum(w.warm_rows), 0) AS seed_pairs
FROM bookings b
LEFT JOIN (SELECT hotel_id, wthr_date, count(*) AS rows_,
                  count(*) FILTER (WHERE avg_tmpr_c > {DEFAULT_THRESHOLD_C}) AS warm_rows
           FROM hotel_weather GROUP BY hotel_id, wthr_date) w
  ON b.hotel_id = w.hotel_id AND w.wthr_date = b.srch_ci
WHERE b.year_in = {DEFAULT_SEED_YEAR}
GROUP BY b.hotel_id
"""
