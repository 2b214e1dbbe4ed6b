"""Hotel demand over both booking sources: guests in house, booking pace, stay types year on year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import booking_date_sql, nights_sql, parse_booking_date
from staylens.functions.stays import children_flag_sql, stay_code_sql, stay_label, stay_label_sql
from staylens.operators.classify import with_stay_class
from staylens.sources.tables import DEFAULT_FILE_SUFFIX, accepted_feed_rows, bookings_of_year

_STAY = ("hotel_id", "srch_ci", "srch_co", "srch_adults_cnt", "srch_children_cnt")
INCORRECT_STAY = "5"


def booked_once(bookings: DataFrame, columns=_STAY) -> DataFrame:
    """History bookings, one row for each id (a file loaded twice repeats its rows).

    Few ids repeat, so rows are dealt out by id before they are merged: merging
    within each task first would sort the whole table once more for nothing.
    """
    rows = bookings.select("id", *columns).repartition("id")
    return rows.groupBy("id").agg(F.min(F.struct(*columns)).alias("stay")).select("stay.*")


def landed_once(feed: DataFrame, columns=_STAY) -> DataFrame:
    """Accepted feed rows, for each id the one that landed first."""
    rows = accepted_feed_rows(feed).select("id", "landed_at", "file_name", *columns).repartition("id")
    first = F.min_by(F.struct(*columns), F.struct("landed_at", "file_name"))
    return rows.groupBy("id").agg(first.alias("stay")).select("stay.*")


def stays_once(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Hotel, check-in day, nights and guests of every stay; incorrect stays and unknown hotels are left out.

    Dates are parsed before a booking's copies are merged: the merge then moves
    days instead of texts, and a later filter on nights does not parse them
    again for every stay class.
    """
    dated = lambda rows: rows.withColumns({"check_in": parse_booking_date("srch_ci"), "check_out": parse_booking_date("srch_co")})
    columns = ("hotel_id", "check_in", "check_out", "srch_adults_cnt", "srch_children_cnt")
    once = booked_once(dated(bookings), columns).unionAll(landed_once(dated(feed), columns))
    people = lambda count: F.greatest(F.coalesce(F.col(count), F.lit(0)), F.lit(0)).cast("long")
    return (
        with_stay_class(once.withColumn("nights", F.datediff("check_out", "check_in")))
        .where((F.col("stay_code") != INCORRECT_STAY) & F.col("hotel_id").isNotNull() & (F.col("nights") > 0))
        .select("hotel_id", "check_in", "nights", (people("srch_adults_cnt") + people("srch_children_cnt")).alias("guests"))
    )


def nightly_occupancy(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Stays and guests in house per hotel and night; incorrect stays and unknown hotels are left out.

    Stays are summed by hotel, check-in and nights before they are spread over
    their nights, so a busy hotel adds a few rows per day, not one per booking.
    """
    return (
        stays_once(bookings, feed)
        .groupBy("hotel_id", "check_in", "nights").agg(F.count("*").alias("stays"), F.sum("guests").alias("guests"))
        .withColumn("night", F.explode(F.expr("sequence(check_in, date_add(check_in, nights - 1))")))
        .groupBy("hotel_id", "night")
        .agg(F.sum("stays").alias("stays"), F.sum("guests").alias("guests"))
    )


def busiest_nights(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Per hotel the most guests in house in one night, and the first ``night`` with that many.

    Arrivals add guests and departures take them away; their running sum over
    a hotel's days is the number in house.  Both are summed per day first, so
    a hotel's window holds days, however many bookings it has.
    """
    move = lambda day, guests: F.struct(day.alias("night"), guests.alias("change"))
    left = F.expr("date_add(check_in, nights)")
    days = (
        stays_once(bookings, feed)
        .select("hotel_id", F.inline(F.array(move(F.col("check_in"), F.col("guests")), move(left, -F.col("guests")))))
        .groupBy("hotel_id", "night").agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("hotel_id").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    most = F.min(F.struct((-F.col("guests")).alias("less"), "night"))
    return (
        days.withColumn("guests", F.sum("change").over(so_far)).where("guests > 0")
        .groupBy("hotel_id").agg(most.alias("most"))
        .select("hotel_id", F.col("most.night").alias("night"), (-F.col("most.less")).alias("guests"))
    )


def booking_pace(bookings: DataFrame, feed: DataFrame) -> DataFrame:
    """Bookings on the books per hotel, check-in month and months ahead, check-ins of 2016 against 2017.

    A booking made five months ahead is on the books at five months and at
    every shorter lead.  Bookings without a hotel or a valid check-in, and
    those made after the check-in month, are left out.
    """
    columns = ("hotel_id", "srch_ci", "date_time")
    check_in = parse_booking_date("srch_ci")
    months = lambda day: 12 * F.year(day) + F.month(day)
    counted = (
        booked_once(bookings, columns).unionAll(landed_once(feed, columns))
        .select(
            "hotel_id", F.month(check_in).alias("check_in_month"), F.year(check_in).alias("year"),
            (months(check_in) - months("date_time")).alias("lead_months"),
        )
        .where("hotel_id is not null and lead_months >= 0 and year in (2016, 2017)")
        .groupBy("hotel_id", "check_in_month", "lead_months")
        .agg(F.count_if(F.col("year") == 2016).alias("in_2016"), F.count_if(F.col("year") == 2017).alias("in_2017"))
    )
    ahead = Window.partitionBy("hotel_id", "check_in_month").orderBy(F.desc("lead_months"))
    ahead = ahead.rowsBetween(Window.unboundedPreceding, 0)
    return counted.select(
        "hotel_id", "check_in_month", "lead_months",
        F.sum("in_2016").over(ahead).alias("booked_2016"), F.sum("in_2017").over(ahead).alias("booked_2017"),
    )


def stay_type_rank_changes(bookings: DataFrame, feed: DataFrame, year: int = 2016) -> DataFrame:
    """Bookings and rank of each stay type per hotel and children flag, history year and streamed year."""
    both = (
        booked_once(bookings_of_year(bookings, year)).withColumn("streamed", F.lit(False))
        .unionAll(landed_once(feed).withColumn("streamed", F.lit(True)))
    )
    counted = (
        with_stay_class(both)
        .groupBy("hotel_id", "children_flag", stay_label("stay_code").alias("stay_type"))
        .agg(F.count_if(~F.col("streamed")).alias("bookings_2016"), F.count_if("streamed").alias("bookings_2017"))
    )
    group = Window.partitionBy("hotel_id", "children_flag")
    place = lambda n: F.when(F.col(n) > 0, F.row_number().over(group.orderBy(F.desc(n), "stay_type")))
    return counted.withColumns({"rank_2016": place("bookings_2016"), "rank_2017": place("bookings_2017")})


_NIGHTS = nights_sql("srch_ci", "srch_co")
_STAYS_SQL = f"""
once AS (
  SELECT false AS streamed, year_in, {', '.join(_STAY)} FROM bookings
  QUALIFY row_number() OVER (PARTITION BY id) = 1
  UNION ALL
  SELECT true, NULL, {', '.join(_STAY)} FROM booking_feed WHERE file_name LIKE '%{DEFAULT_FILE_SUFFIX}'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name) = 1),
nights AS (SELECT *, {_NIGHTS} AS nights, {booking_date_sql('srch_ci')} AS check_in FROM once),
stays AS (SELECT *, {stay_code_sql('nights')} AS stay_code, {children_flag_sql('srch_children_cnt')} AS children_flag FROM nights)
"""

NIGHTLY_OCCUPANCY_SQL = f"""
WITH {_STAYS_SQL},
spread AS (
  SELECT *, unnest(range(nights)) AS i FROM stays
  WHERE stay_code <> '{INCORRECT_STAY}' AND hotel_id IS NOT NULL)
SELECT hotel_id, CAST(check_in + CAST(i AS INTEGER) AS DATE) AS night, count(*) AS stays,
       CAST(sum(greatest(coalesce(srch_adults_cnt, 0), 0) + greatest(coalesce(srch_children_cnt, 0), 0)) AS BIGINT) AS guests
FROM spread GROUP BY ALL
"""

STAY_TYPE_RANK_CHANGES_SQL = f"""
WITH {_STAYS_SQL},
counted AS (
  SELECT hotel_id, children_flag, {stay_label_sql('stay_code')} AS stay_type,
         count(*) FILTER (NOT streamed) AS bookings_2016, count(*) FILTER (streamed) AS bookings_2017
  FROM stays WHERE streamed OR year_in = 2016 GROUP BY ALL)
SELECT *,
  CASE WHEN bookings_2016 > 0 THEN CAST(row_number() OVER (
    PARTITION BY hotel_id, children_flag ORDER BY bookings_2016 DESC, stay_type) AS INTEGER) END AS rank_2016,
  CASE WHEN bookings_2017 > 0 THEN CAST(row_number() OVER (
    PARTITION BY hotel_id, children_flag ORDER BY bookings_2017 DESC, stay_type) AS INTEGER) END AS rank_2017
FROM counted
"""

BUSIEST_NIGHTS_SQL = f"""
SELECT hotel_id, night, guests FROM ({NIGHTLY_OCCUPANCY_SQL}) n WHERE guests > 0
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY guests DESC, night) = 1
"""

BOOKING_PACE_SQL = f"""
WITH once AS (
  SELECT hotel_id, srch_ci, date_time FROM bookings QUALIFY row_number() OVER (PARTITION BY id) = 1
  UNION ALL
  SELECT hotel_id, srch_ci, date_time FROM booking_feed WHERE file_name LIKE '%{DEFAULT_FILE_SUFFIX}'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name) = 1),
made AS (
  SELECT hotel_id, year(check_in) AS y, CAST(month(check_in) AS INTEGER) AS check_in_month,
         CAST(12 * (year(check_in) - year(date_time)) + month(check_in) - month(date_time) AS INTEGER) AS lead_months
  FROM (SELECT hotel_id, date_time, {booking_date_sql('srch_ci')} AS check_in FROM once) d
  WHERE hotel_id IS NOT NULL AND year(check_in) IN (2016, 2017)),
leads AS (SELECT DISTINCT hotel_id, check_in_month, lead_months FROM made WHERE lead_months >= 0)
SELECT l.*, count(*) FILTER (m.y = 2016) AS booked_2016, count(*) FILTER (m.y = 2017) AS booked_2017
FROM leads l JOIN made m ON m.hotel_id = l.hotel_id AND m.check_in_month = l.check_in_month AND m.lead_months >= l.lead_months
GROUP BY ALL
"""
