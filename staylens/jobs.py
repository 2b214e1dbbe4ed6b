"""Ready-to-run batch jobs over the tables kept under one root folder.

Each function takes a ``SparkSession`` and the root folder holding the
``<name>.parquet`` tables and returns a DataFrame.  Jobs that also write
(the seed, quarantine and validation tables, the results table) write under
the shared folder named by ``spark.checkpoint.dir`` and return what they
wrote.  The ``*_SQL`` constants state what a job returns as DuckDB SQL over
the same tables; the test suite compares the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.dates import DATE_TEXT_PATTERN_SQL, booking_date_sql, nights_sql
from staylens.functions.jsonfields import json_object_sql, text_field_sql, whole_number_field_sql
from staylens.functions.stays import (
    decode_children_sql,
    encode_visit_key,
    decode_hotel_id_sql,
    decode_stay_type_sql,
    hotel_text_sql,
    stay_label_sql,
)
from staylens.operators import classify, counts, messages, ranking, validation, weather
from staylens.plans import guests, history, popular, reconcile, results, seed, trends
from staylens.plans.seed import DEFAULT_SEED_YEAR, classified_sql
from staylens.sources import jsonlines
from staylens.sources import tables as T
from staylens.sources.results import (
    append_results,
    create_results_table,
    overwrite_results,
    write_findings,
)
from staylens.streaming.results import create_current_results, current_results, start_results
from staylens.workspace import ensure_checkpoint_dir, fresh_path, slug, work_path, write_once


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_table(spark, root, name)


# Per-booking transforms ---------------------------------------------------


def booking_projection(spark: SparkSession, root: str) -> DataFrame:
    """Hotel, child count and dates of every history booking, taken by column name."""
    return classify.project_bookings(_read(spark, root, T.BOOKINGS))


BOOKING_PROJECTION_SQL = "SELECT id, hotel_id, srch_children_cnt, srch_ci, srch_co FROM bookings"


def stay_length(spark: SparkSession, root: str) -> DataFrame:
    """Nights (check-out minus check-in) of every history booking."""
    return classify.stay_lengths(_read(spark, root, T.BOOKINGS))


STAY_LENGTH_SQL = f"SELECT id, srch_ci, srch_co, {nights_sql('srch_ci', 'srch_co')} AS nights FROM bookings"


def classify_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stay class and children flag of every history booking."""
    return classify.classify_stays(_read(spark, root, T.BOOKINGS))


CLASSIFY_STAYS_SQL = f"""
SELECT id, stay_code, {stay_label_sql('stay_code')} AS stay_type, children_flag
FROM ({classified_sql('bookings')}) c
"""


def flag_children(spark: SparkSession, root: str) -> DataFrame:
    """Children flag of every history booking."""
    return classify.children_flags(_read(spark, root, T.BOOKINGS))


FLAG_CHILDREN_SQL = f"SELECT id, children_flag FROM ({classified_sql('bookings')}) c"


def encode_visit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Packed visit key of every history booking."""
    return classify.visit_keys(_read(spark, root, T.BOOKINGS))


ENCODE_VISIT_KEYS_SQL = f"""
SELECT id, {hotel_text_sql('hotel_id')} || '_' || stay_code || '_' || children_flag AS hotelKey
FROM ({classified_sql('bookings')}) c
"""


# Counts over the history ---------------------------------------------------


def stay_class_totals(spark: SparkSession, root: str) -> DataFrame:
    """History bookings per year and stay class."""
    return counts.stay_class_totals(_read(spark, root, T.BOOKINGS))


STAY_CLASS_TOTALS_SQL = f"""
SELECT year_in, stay_code, {stay_label_sql('stay_code')} AS stay_type, count(*) AS bookings
FROM ({classified_sql('bookings')}) c GROUP BY year_in, stay_code
"""


def visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """History bookings per hotel, stay class and children flag."""
    return counts.visit_counts(_read(spark, root, T.BOOKINGS))


VISIT_COUNTS_SQL = f"""
SELECT hotel_id, stay_code, children_flag, count(*) AS bookings
FROM ({classified_sql('bookings')}) c GROUP BY hotel_id, stay_code, children_flag
"""


def approx_distinct_guests_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and estimated distinct guests per visit key over the whole history."""
    return counts.approx_distinct_guests(_read(spark, root, T.BOOKINGS))


def approx_stay_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile nights per hotel over the whole history."""
    return counts.approx_stay_length_quantiles(_read(spark, root, T.BOOKINGS))


# Weather -------------------------------------------------------------------


def warm_weather_filter(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Hotel-days warmer than the threshold, all columns."""
    return weather.warm_days(_read(spark, root, T.HOTEL_WEATHER), threshold)


WARM_WEATHER_FILTER_SQL = "SELECT * FROM hotel_weather WHERE avg_tmpr_c > 0.0"


def booking_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Every history booking paired with its hotel's weather rows on the check-in day."""
    return weather.booking_weather_pairs(
        _read(spark, root, T.BOOKINGS), _read(spark, root, T.HOTEL_WEATHER)
    )


BOOKING_WEATHER_JOIN_SQL = """
SELECT b.id, b.hotel_id, b.srch_ci, b.srch_co, b.srch_children_cnt, w.wthr_date, w.avg_tmpr_c
FROM bookings b JOIN hotel_weather w ON b.hotel_id = w.hotel_id AND w.wthr_date = b.srch_ci
"""


def duplicate_weather_days(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-days with more than one weather row."""
    return weather.duplicate_weather_days(_read(spark, root, T.HOTEL_WEATHER))


DUPLICATE_WEATHER_DAYS_SQL = """
SELECT hotel_id, wthr_date, count(*) AS weather_rows, count(DISTINCT avg_tmpr_c) AS readings,
       min(avg_tmpr_c) AS min_tmpr_c, max(avg_tmpr_c) AS max_tmpr_c
FROM hotel_weather GROUP BY hotel_id, wthr_date HAVING count(*) > 1
"""


def last_known_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every history booking with its hotel's latest reading on or before the check-in day."""
    return weather.last_known_weather(_read(spark, root, T.BOOKINGS), _read(spark, root, T.HOTEL_WEATHER))


LAST_KNOWN_WEATHER_SQL = f"""
WITH readings AS (
  SELECT hotel_id, {booking_date_sql('wthr_date')} AS weather_day, max(avg_tmpr_c) AS avg_tmpr_c
  FROM hotel_weather WHERE avg_tmpr_c IS NOT NULL GROUP BY ALL),
days AS (SELECT id, hotel_id, srch_ci, {booking_date_sql('srch_ci')} AS day FROM bookings)
SELECT d.id, d.hotel_id, d.srch_ci, r.weather_day, r.avg_tmpr_c, CAST(d.day - r.weather_day AS INTEGER) AS days_old
FROM days d ASOF LEFT JOIN (SELECT * FROM readings WHERE weather_day IS NOT NULL) r
  ON d.hotel_id = r.hotel_id AND d.day >= r.weather_day
"""


# The history seed ------------------------------------------------------------


def seed_by_hotel(
    spark: SparkSession, root: str, year: int = DEFAULT_SEED_YEAR, threshold: float = 0.0
) -> DataFrame:
    """The seed of the current history: one row per hotel with class counters."""
    return seed.historical_seed_by_hotel(
        _read(spark, root, T.BOOKINGS), _read(spark, root, T.HOTEL_WEATHER), year, threshold
    )


def stored_seed(
    spark: SparkSession, root: str, checkpoint: str, year: int = DEFAULT_SEED_YEAR, threshold: float = 0.0
) -> DataFrame:
    """The seed of the stream that keeps its progress in ``checkpoint``, per visit key.

    Computed from the current history when the stream first starts and kept
    beside its checkpoint, so a restarted stream goes on from the same values
    even if the history has changed.  A new checkpoint gets a new seed.
    """
    path = f"{checkpoint.rstrip('/')}-seed-{year}-above-{threshold}"
    write_once(seed_by_hotel(spark, root, year, threshold), path)
    return seed.seed_rows(spark.read.parquet(path))


def historical_seed(spark: SparkSession, root: str) -> DataFrame:
    """Warm-day 2016 bookings per visit key, kept for the stream's initial state."""
    return seed.seed_rows(seed_by_hotel(spark, root))


HISTORICAL_SEED_SQL = seed.HISTORICAL_SEED_SQL


def seed_stats(spark: SparkSession, root: str) -> DataFrame:
    """The seed as summaries of n observations of 1.0 per visit key."""
    return seed.seed_stats(historical_seed(spark, root))


SEED_STATS_SQL = seed.SEED_STATS_SQL


def stay_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Nights summary per visit key over the warm-day 2016 history."""
    return seed.stay_length_stats(_read(spark, root, T.BOOKINGS), _read(spark, root, T.HOTEL_WEATHER))


STAY_LENGTH_STATS_SQL = seed.STAY_LENGTH_STATS_SQL


def seed_coverage_by_hotel(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel: 2016 bookings, those with weather, those on warm days, seed pairs."""
    return seed.seed_coverage_by_hotel(_read(spark, root, T.BOOKINGS), _read(spark, root, T.HOTEL_WEATHER))


SEED_COVERAGE_BY_HOTEL_SQL = seed.SEED_COVERAGE_BY_HOTEL_SQL


def history_only_keys(spark: SparkSession, root: str) -> DataFrame:
    """Seed keys that no accepted landed booking reaches."""
    streamed = popular.streamed_counts(_read(spark, root, T.BOOKING_FEED))
    return seed.history_only_keys(historical_seed(spark, root), streamed)


HISTORY_ONLY_KEYS_SQL = popular.HISTORY_ONLY_KEYS_SQL


# The popular stay types --------------------------------------------------------


def popular_stay_types(spark: SparkSession, root: str) -> DataFrame:
    """Stay types ranked per hotel and children group from the seed plus landed bookings."""
    return popular.popular_stay_types(seed_by_hotel(spark, root), _read(spark, root, T.BOOKING_FEED))


POPULAR_STAY_TYPES_SQL = popular.POPULAR_STAY_TYPES_SQL


def popular_stay_types_with_seed_only(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`popular_stay_types`, ranking keys seen only in the seed as well."""
    return popular.popular_stay_types(
        seed_by_hotel(spark, root), _read(spark, root, T.BOOKING_FEED), include_seed_only=True
    )


POPULAR_STAY_TYPES_WITH_SEED_ONLY_SQL = popular.POPULAR_STAY_TYPES_WITH_SEED_ONLY_SQL


# Sources with dirty input ------------------------------------------------------


def json_bookings_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed bookings from raw JSON lines; lines that are not JSON objects are quarantined."""
    lines = _checked_lines(spark, root)
    bad = lines.where("not is_object").select("line_id", "source_file", "value")
    write_findings(bad, fresh_path(spark, "quarantine", "json_lines"))
    return lines.where("is_object").drop("source_file", "is_object", "value")


def _checked_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw JSON lines parsed once into a table under the shared folder."""
    checked = jsonlines.checked_booking_lines(_read(spark, root, T.BOOKING_JSON_LINES))
    return write_findings(checked, fresh_path(spark, "booking_lines"))


def _json_booking_field(name: str, kind: str) -> str:
    if kind == "text":
        return text_field_sql("doc", name)
    return whole_number_field_sql("doc", name, kind)


JSON_BOOKINGS_PARSE_SQL = f"""
SELECT line_id,
       {_json_booking_field('id', 'BIGINT')} AS id,
       {_json_booking_field('user_id', 'INTEGER')} AS user_id,
       {_json_booking_field('srch_ci', 'text')} AS srch_ci,
       {_json_booking_field('srch_co', 'text')} AS srch_co,
       {_json_booking_field('srch_adults_cnt', 'INTEGER')} AS srch_adults_cnt,
       {_json_booking_field('srch_children_cnt', 'INTEGER')} AS srch_children_cnt,
       {_json_booking_field('hotel_id', 'BIGINT')} AS hotel_id
FROM (SELECT line_id, {json_object_sql('value')} AS doc FROM booking_json_lines) l
WHERE doc IS NOT NULL
"""


def history_year_load(spark: SparkSession, root: str, year: int = 2017, target: str | None = None) -> DataFrame:
    """Loads a finished year's landed files and JSON lines into the booking history; returns that partition.

    ``target`` is the history's folder, partitioned by ``year_in``; without it
    all loads of ``root`` share one under the shared folder.  Lines that are not
    JSON objects or have no id are quarantined.
    """
    target = target or work_path(spark, "history", slug(root))
    lines = _checked_lines(spark, root)
    bad = lines.where("id is null").select("line_id", "source_file", "is_object", "value")
    write_findings(bad, fresh_path(spark, "quarantine", "history_lines"))
    history.load_year(history.year_records(_read(spark, root, T.BOOKING_FEED), lines, year), target)
    return T.bookings_of_year(spark.read.parquet(target), year)


HISTORY_YEAR_LOAD_SQL = history.HISTORY_YEAR_LOAD_SQL % JSON_BOOKINGS_PARSE_SQL


def invalid_booking_dates(spark: SparkSession, root: str) -> DataFrame:
    """Present but invalid check-in and check-out values of history and landed bookings."""
    found = validation.invalid_booking_dates(_read(spark, root, T.BOOKINGS), T.BOOKINGS).unionByName(
        validation.invalid_booking_dates(_read(spark, root, T.BOOKING_FEED), T.BOOKING_FEED)
    )
    return write_findings(found, fresh_path(spark, "quarantine", "booking_dates"))


def _invalid_dates_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source_table, id, '{c}' AS column_name, {c} AS value FROM {table} "
        f"WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{DATE_TEXT_PATTERN_SQL}')"
        for c in ("srch_ci", "srch_co")
    )


INVALID_BOOKING_DATES_SQL = _invalid_dates_sql("bookings") + " UNION ALL " + _invalid_dates_sql("booking_feed")


def repeated_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    """Booking ids loaded more than once, in the history and across landed files."""
    found = validation.repeated_ids(_read(spark, root, T.BOOKINGS), T.BOOKINGS).unionByName(
        validation.repeated_ids(
            _read(spark, root, T.BOOKING_FEED), T.BOOKING_FEED, file_col="file_name", ignore=("landed_at",)
        )
    )
    return write_findings(found, fresh_path(spark, "validation", "repeated_ids"))


REPEATED_BOOKING_IDS_SQL = """
SELECT 'bookings' AS source_table, id, count(*) AS copies, CAST(NULL AS BIGINT) AS files,
       count(DISTINCT b) = 1 AS identical
FROM (SELECT id, b FROM bookings b) t GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'booking_feed', id, count(*), count(DISTINCT file_name),
       count(DISTINCT (id, date_time, user_id, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, hotel_id)) = 1
FROM booking_feed GROUP BY id HAVING count(*) > 1
"""


def relanded_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed booking files that repeat an earlier file's records under a new name."""
    return validation.relanded_files(_read(spark, root, T.BOOKING_FEED))


_FEED_RECORD = "id, date_time, user_id, srch_ci, srch_co, srch_adults_cnt, srch_children_cnt, hotel_id"

RELANDED_FEED_FILES_SQL = f"""
WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at, count(*) AS rows,
         list_sort(list(({_FEED_RECORD}))) AS records
  FROM booking_feed GROUP BY file_name),
groups AS (
  SELECT *, min((landed_at, file_name)) OVER (PARTITION BY rows, records) AS first_,
         count(*) OVER (PARTITION BY rows, records) AS copies
  FROM files)
SELECT file_name, landed_at, rows, first_[2] AS first_file_name, first_[1] AS first_landed_at
FROM groups WHERE copies > 1 AND file_name <> first_[2]
"""


def late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed booking files that arrived over 12 hours after their newest booking."""
    return validation.late_files(_read(spark, root, T.BOOKING_FEED))


LATE_LANDED_FILES_SQL = f"""
SELECT file_name, rows, newest_booking, landed_at,
       (epoch_us(landed_at) - epoch_us(newest_booking)) / 3.6e9 AS delay_hours
FROM (SELECT file_name, count(*) AS rows, max(date_time) AS newest_booking, min(landed_at) AS landed_at
      FROM booking_feed GROUP BY file_name) f
WHERE (epoch_us(landed_at) - epoch_us(newest_booking)) / 3.6e9 > {validation.DEFAULT_MAX_DELAY_HOURS}
"""


def nightly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Stays and guests in house per hotel and night, from the history and the landed files."""
    return trends.nightly_occupancy(_read(spark, root, T.BOOKINGS), _read(spark, root, T.BOOKING_FEED))


NIGHTLY_OCCUPANCY_SQL = trends.NIGHTLY_OCCUPANCY_SQL


def stay_type_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Popularity of each stay type per hotel and children group, 2016 against 2017."""
    return trends.stay_type_rank_changes(_read(spark, root, T.BOOKINGS), _read(spark, root, T.BOOKING_FEED))


STAY_TYPE_RANK_CHANGES_SQL = trends.STAY_TYPE_RANK_CHANGES_SQL


def busiest_nights(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel the most guests in house in one night, and the first night with that many."""
    return trends.busiest_nights(_read(spark, root, T.BOOKINGS), _read(spark, root, T.BOOKING_FEED))


BUSIEST_NIGHTS_SQL = trends.BUSIEST_NIGHTS_SQL


def booking_pace(spark: SparkSession, root: str) -> DataFrame:
    """Bookings on the books per hotel, check-in month and months ahead, 2016 against 2017."""
    return trends.booking_pace(_read(spark, root, T.BOOKINGS), _read(spark, root, T.BOOKING_FEED))


BOOKING_PACE_SQL = trends.BOOKING_PACE_SQL


def returning_guests(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel the guests of 2016 and 2017, those who returned and those who moved to other hotels."""
    return guests.returning_guests(_read(spark, root, T.BOOKINGS), _read(spark, root, T.BOOKING_FEED))


RETURNING_GUESTS_SQL = guests.RETURNING_GUESTS_SQL


# Count messages ------------------------------------------------------------------


def encode_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Count messages for per-key counts over all landed bookings (no seed, every file)."""
    per_key = counts.visit_counts(_read(spark, root, T.BOOKING_FEED), "count")
    keyed = per_key.select(
        encode_visit_key("hotel_id", "stay_code", "children_flag").alias("hotelKey"), "count"
    )
    return messages.encode_count_messages(keyed)


ENCODE_COUNT_MESSAGES_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
       '{{"count":"' || count(*) || '","hotelKey":"' || hotelKey || '"}}' AS value
FROM (SELECT {hotel_text_sql('hotel_id')} || '_' || stay_code || '_' || children_flag AS hotelKey
      FROM ({classified_sql('booking_feed')}) c) k
GROUP BY hotelKey
"""


def decode_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed count and hotelKey per message; values that are not JSON objects are quarantined."""
    log = _read(spark, root, T.COUNT_MESSAGES)
    write_findings(messages.non_object_messages(log), fresh_path(spark, "quarantine", "count_messages_not_json"))
    return write_findings(messages.decode_count_messages(log), fresh_path(spark, "decoded_count_messages"))


DECODE_COUNT_MESSAGES_SQL = f"""
SELECT log_partition, log_offset,
       {whole_number_field_sql('doc', 'count', 'BIGINT', signed=False)} AS count,
       {text_field_sql('doc', 'hotelKey')} AS hotelKey
FROM (SELECT log_partition, log_offset, {json_object_sql('value')} AS doc FROM count_messages) m
WHERE doc IS NOT NULL
"""


def malformed_count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be used, with the reason, written to a quarantine table."""
    found = messages.malformed_count_messages(_read(spark, root, T.COUNT_MESSAGES))
    return write_findings(found, fresh_path(spark, "quarantine", "count_messages"))


MALFORMED_COUNT_MESSAGES_SQL = f"""
SELECT log_partition, log_offset, value, reason FROM (
  SELECT log_partition, log_offset, value,
         CASE WHEN doc IS NULL THEN 'not_json'
              WHEN {text_field_sql('doc', 'hotelKey')} IS NULL THEN 'no_key'
              WHEN {whole_number_field_sql('doc', 'count', 'BIGINT', signed=False)} IS NULL THEN 'bad_count'
         END AS reason
  FROM (SELECT log_partition, log_offset, value, {json_object_sql('value')} AS doc FROM count_messages) m) r
WHERE reason IS NOT NULL
"""


def latest_count_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The largest (latest) count per hotelKey in the message log."""
    return messages.latest_count_per_key(_read(spark, root, T.COUNT_MESSAGES))


LATEST_COUNT_PER_KEY_SQL = results.LATEST_COUNT_PER_KEY_SQL

_MESSAGE_KEYS_SQL = f"""
SELECT DISTINCT hotelKey FROM (
  SELECT {text_field_sql('doc', 'hotelKey')} AS hotelKey
  FROM (SELECT {json_object_sql('value')} AS doc FROM count_messages) m) k
WHERE hotelKey IS NOT NULL
"""


def _decoded_keys(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_visit_keys(messages.message_keys(_read(spark, root, T.COUNT_MESSAGES)))


def decode_children(spark: SparkSession, root: str) -> DataFrame:
    """Children label of every distinct hotelKey in the message log."""
    return _decoded_keys(spark, root).select("hotelKey", "children")


DECODE_CHILDREN_SQL = f"SELECT hotelKey, {decode_children_sql('hotelKey')} AS children FROM ({_MESSAGE_KEYS_SQL}) k"


def decode_stay_type(spark: SparkSession, root: str) -> DataFrame:
    """Stay label of every distinct hotelKey in the message log."""
    return _decoded_keys(spark, root).select("hotelKey", "visit_type")


DECODE_STAY_TYPE_SQL = f"SELECT hotelKey, {decode_stay_type_sql('hotelKey')} AS visit_type FROM ({_MESSAGE_KEYS_SQL}) k"


def decode_hotel_id(spark: SparkSession, root: str) -> DataFrame:
    """Hotel id text of every distinct hotelKey in the message log."""
    return _decoded_keys(spark, root).select("hotelKey", "hotel_id")


DECODE_HOTEL_ID_SQL = f"SELECT hotelKey, {decode_hotel_id_sql('hotelKey')} AS hotel_id FROM ({_MESSAGE_KEYS_SQL}) k"


def decode_visit_keys(spark: SparkSession, root: str) -> DataFrame:
    """Hotel id, stay label and children label of every distinct hotelKey."""
    return _decoded_keys(spark, root).select("hotelKey", "hotel_id", "visit_type", "children")


DECODE_VISIT_KEYS_SQL = f"""
SELECT hotelKey, {decode_hotel_id_sql('hotelKey')} AS hotel_id,
       {decode_stay_type_sql('hotelKey')} AS visit_type, {decode_children_sql('hotelKey')} AS children
FROM ({_MESSAGE_KEYS_SQL}) k
"""


# The results table ---------------------------------------------------------------


def _lasting_results_table(spark: SparkSession, root: str) -> str:
    """The results table that all runs over ``root`` append to, created empty; returns its name."""
    own = slug(root)
    name = f"visit_results_of_{own.rpartition('-')[2]}"
    create_results_table(spark, name, work_path(spark, "results", own))
    return name


def new_results_table(spark: SparkSession, root: str, filled: bool = True) -> str:
    """A fresh results table, holding the rows of ``visit_results`` if ``filled``; returns its name."""
    name = f"visit_results_{uuid.uuid4().hex[:12]}"
    create_results_table(spark, name, fresh_path(spark, "results"))
    if filled:
        append_results(_read(spark, root, T.VISIT_RESULTS), name)
    return name


def visit_results_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Labelled latest counts from the message log, appended to the results table.

    Returns the rows this run appended.  Without ``table``, all runs over
    ``root`` append to one table under the shared folder.
    """
    table = table or _lasting_results_table(spark, root)
    ensure_checkpoint_dir(spark)
    rows = results.visit_result_rows(_read(spark, root, T.COUNT_MESSAGES)).checkpoint(eager=True)
    append_results(rows, table)
    return rows


VISIT_RESULTS_JOB_SQL = results.VISIT_RESULTS_JOB_SQL


def visit_results_overwrite(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replaces the results table with a fresh snapshot from the message log; returns the table."""
    table = table or new_results_table(spark, root, filled=False)
    overwrite_results(results.visit_result_rows(_read(spark, root, T.COUNT_MESSAGES)), table)
    return spark.table(table)


VISIT_RESULTS_OVERWRITE_SQL = results.VISIT_RESULTS_JOB_SQL


def visit_results_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merges the latest counts into the results table per group; returns the table."""
    table = table or new_results_table(spark, root)
    merged = results.merge_results(
        spark.table(table), results.visit_result_rows(_read(spark, root, T.COUNT_MESSAGES))
    )
    overwrite_results(merged, table)
    return spark.table(table)


VISIT_RESULTS_UPSERT_SQL = results.VISIT_RESULTS_UPSERT_SQL


def visit_results_stream(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Merges the messages that are new since the last run into the results table; returns the table.

    A group keeps the largest count it has ever had.  Pass the same ``table``
    (of :func:`staylens.streaming.results.create_current_results`) and ``checkpoint`` to each run; without them a run starts from the rows of
    ``visit_results`` and reads the whole message log.
    """
    if table is None:
        table = f"visit_results_{uuid.uuid4().hex[:12]}"
        create_current_results(spark, table, fresh_path(spark, "results"), _read(spark, root, T.VISIT_RESULTS))
    checkpoint = checkpoint or fresh_path(spark, "results-checkpoints")
    query = start_results(
        T.stream_table(spark, root, T.COUNT_MESSAGES),
        table,
        work=f"{checkpoint.rstrip('/')}-merged",
        checkpoint=checkpoint,
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return current_results(spark, table)


VISIT_RESULTS_STREAM_SQL = f"""
SELECT hotel_id, visit_type, children, max(vCounts) AS vCounts
FROM (SELECT hotel_id, visit_type, children, vCounts FROM visit_results
      UNION ALL SELECT hotel_id, visit_type, children, vCounts FROM ({results.VISIT_RESULTS_JOB_SQL}) j) b
GROUP BY ALL
"""


def reconcile_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose count differs between bookings, count messages and results table, with the job at fault.

    Reads all tables by their catalog names; those of a folder are registered first.
    """
    names = (T.BOOKINGS, T.HOTEL_WEATHER, T.BOOKING_FEED, T.COUNT_MESSAGES, T.VISIT_RESULTS)
    root = T.registered(spark, root, *names)
    published = results.visit_result_rows(_read(spark, root, T.COUNT_MESSAGES))
    return reconcile.differing_counts(popular_stay_types(spark, root), published, _read(spark, root, T.VISIT_RESULTS))


RECONCILE_VISIT_COUNTS_SQL = reconcile.RECONCILE_VISIT_COUNTS_SQL


# Ranking the results table ------------------------------------------------------------


def _results(spark: SparkSession, root: str, table: str | None) -> DataFrame:
    """The results table: a catalog table by name, or ``visit_results`` under ``root``."""
    return T.read_catalog_table(spark, table) if table else _read(spark, root, T.VISIT_RESULTS)


def stay_ranking_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The results table ranked per hotel and children group, sorted for display.

    The ranked rows are also registered as the temporary view ``type_results``.
    """
    return ranking.stay_ranking_report(_results(spark, root, table), view_name="type_results")


_RANKED_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY hotel_id, children
                                  ORDER BY vCounts DESC NULLS LAST, visit_type ASC) AS INTEGER) AS rn
FROM visit_results
"""

RANK_STAY_TYPES_SQL = _RANKED_SQL
STAY_RANKING_REPORT_SQL = _RANKED_SQL + " ORDER BY hotel_id, children, vCounts NULLS FIRST, rn DESC"
REPORT_HEAD_SQL = STAY_RANKING_REPORT_SQL + " LIMIT 20"


def rank_stay_types(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every results row with its rank in its hotel and children group."""
    return ranking.rank_stay_types(_results(spark, root, table))


def report_head(
    spark: SparkSession, root: str, n: int = ranking.DEFAULT_HEAD_ROWS, table: str | None = None
) -> DataFrame:
    """The first ``n`` rows of the sorted ranking report."""
    return ranking.report_head(_results(spark, root, table), n)


def most_popular_stay_type(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The first-ranked stay type per hotel and children group of the results table."""
    return ranking.most_popular_stay_type(_results(spark, root, table))


MOST_POPULAR_STAY_TYPE_SQL = f"SELECT hotel_id, children, visit_type, vCounts FROM ({_RANKED_SQL}) r WHERE rn = 1"
