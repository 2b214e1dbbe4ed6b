"""One visit count traced through the jobs that make, publish and store it.

Three figures belong to every hotel, stay type and children group: what the
bookings give, what the count messages say, and what the results table holds.
Where they differ, the first job that departs from its input is named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.popular import POPULAR_STAY_TYPES_SQL
from staylens.plans.results import GROUP_COLUMNS, VISIT_RESULTS_JOB_SQL

# The figures in the order in which the jobs produce them.
FIGURES = ("expected", "published", "stored")


def differing_counts(expected: DataFrame, published: DataFrame, stored: DataFrame) -> DataFrame:
    """Groups whose largest ``vCounts`` differ between the three tables, with the ``fault``.

    ``fault`` is "stream" where the published figure is not the expected one,
    else "results".  A figure is null where its table lacks the group or holds
    only nulls for it.  All three are reduced to their largest count map-side
    and meet in one shuffle, so repeated rows change nothing.
    """
    sides = None
    for name, table in zip(FIGURES, (expected, published, stored), strict=True):
        own = table.select(*GROUP_COLUMNS, *[(F.col("vCounts") if f == name else F.lit(None).cast("long")).alias(f) for f in FIGURES])
        sides = own if sides is None else sides.unionByName(own)
    same = F.col("published").eqNullSafe(F.col("expected"))
    return (
        sides.groupBy(*GROUP_COLUMNS)
        .agg(*[F.max(f).alias(f) for f in FIGURES])
        .where(~(same & F.col("stored").eqNullSafe(F.col("expected"))))
        .withColumn("fault", F.when(same, F.lit("results")).otherwise(F.lit("stream")))
    )


_GROUP = ", ".join(GROUP_COLUMNS)

RECONCILE_VISIT_COUNTS_SQL = f"""
WITH sides AS (
  SELECT {_GROUP}, vCounts AS expected, NULL AS published, NULL AS stored FROM ({POPULAR_STAY_TYPES_SQL}) e
  UNION ALL SELECT {_GROUP}, NULL, vCounts, NULL FROM ({VISIT_RESULTS_JOB_SQL}) p
  UNION ALL SELECT {_GROUP}, NULL, NULL, vCounts FROM visit_results),
figures AS (
  SELECT {_GROUP}, max(expected)::BIGINT AS expected, max(published)::BIGINT AS published, max(stored)::BIGINT AS stored
  FROM sides GROUP BY ALL)
SELECT *, CASE WHEN published IS DISTINCT FROM expected THEN 'stream' ELSE 'results' END AS fault
FROM figures WHERE published IS DISTINCT FROM expected OR stored IS DISTINCT FROM expected
"""
