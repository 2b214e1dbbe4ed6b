"""From the count-message log to the labelled results table.

The results job keeps the latest count of every visit key (the numeric
maximum, since counts never fall and delivery is at least once), decodes
the key into hotel id, stay label and children label, and writes the rows
to the results table: appended by default (a rerun appends again), or
replacing the table, or merged per group so reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.jsonfields import json_object_sql, text_field_sql, whole_number_field_sql
from staylens.functions.stays import decode_children_sql, decode_hotel_id_sql, decode_stay_type_sql
from staylens.operators.messages import decode_visit_keys, latest_count_per_key
from staylens.schemas import RESULTS_COLUMNS

GROUP_COLUMNS = ("hotel_id", "visit_type", "children")


def visit_result_rows(messages: DataFrame) -> DataFrame:
    """One labelled row per distinct hotelKey with its largest count, in table order."""
    latest = latest_count_per_key(messages, "vCounts")
    return decode_visit_keys(latest).select(*RESULTS_COLUMNS)


def merge_results(existing: DataFrame, new: DataFrame, keep_larger: bool = False) -> DataFrame:
    """One row per (hotel_id, visit_type, children) group.

    Where new rows hold the group, their largest count wins; otherwise the
    group keeps the largest of its existing counts (null only if all are).
    With ``keep_larger`` the group keeps the largest count of both sides,
    which suits runs that read only the messages that arrived since the
    last run: a stale replayed count can then never lower a total.
    One shuffle over the union of both sides.
    """
    tagged = existing.select(*RESULTS_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        new.select(*RESULTS_COLUMNS, F.lit(True).alias("is_new"))
    )
    merged = tagged.groupBy(*GROUP_COLUMNS).agg(
        F.bool_or("is_new").alias("has_new"),
        F.max(F.when(F.col("is_new"), F.col("vCounts"))).alias("new_max"),
        F.max(F.when(~F.col("is_new"), F.col("vCounts"))).alias("old_max"),
    )
    if keep_larger:
        counts = F.greatest(F.col("new_max"), F.col("old_max"))
    else:
        counts = F.when(F.col("has_new"), F.col("new_max")).otherwise(F.col("old_max"))
    return merged.select(*GROUP_COLUMNS, counts.alias("vCounts"))


# The same results as DuckDB SQL (used by the tests).

USABLE_COUNTS_SQL = f"""
SELECT hotelKey, count
FROM (SELECT {text_field_sql('doc', 'hotelKey')} AS hotelKey,
             {whole_number_field_sql('doc', 'count', 'BIGINT', signed=False)} AS count
      FROM (SELECT {json_object_sql('value')} AS doc FROM count_messages) m) u
WHERE hotelKey IS NOT NULL AND count IS NOT NULL
"""

LATEST_COUNT_PER_KEY_SQL = f"""
SELECT hotelKey, max(count) AS vCount FROM ({USABLE_COUNTS_SQL}) u GROUP BY hotelKey
"""

VISIT_RESULTS_JOB_SQL = f"""
SELECT {decode_hotel_id_sql('hotelKey')} AS hotel_id, {decode_stay_type_sql('hotelKey')} AS visit_type,
       {decode_children_sql('hotelKey')} AS children, vCount AS vCounts
FROM ({LATEST_COUNT_PER_KEY_SQL}) l
"""

VISIT_RESULTS_UPSERT_SQL = f"""
WITH new AS (SELECT hotel_id, visit_type, children, max(vCounts) AS vCounts
             FROM ({VISIT_RESULTS_JOB_SQL}) j GROUP BY ALL),
     old AS (SELECT hotel_id, visit_type, children, max(vCounts) AS vCounts
             FROM visit_results GROUP BY ALL)
SELECT * FROM new
UNION ALL
SELECT * FROM old o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.hotel_id = o.hotel_id
                  AND n.visit_type = o.visit_type AND n.children = o.children)
"""
