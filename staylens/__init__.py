"""staylens: hotel stay analytics on Spark.

The library answers one question over hotel booking data: for each hotel,
for parties with and without children, how many bookings fall in each
length-of-stay class, and how do the classes rank?  It does so with three
kinds of jobs that share the same column expressions:

* batch jobs over the booking history and daily hotel weather
  (``staylens.plans``, ``staylens.operators``),
* a Structured Streaming job that keeps seeded running counts per visit key
  as booking files land and publishes them as JSON count messages
  (``staylens.streaming``),
* jobs that turn the count-message log into a labelled results table and
  rank stay types per hotel (``staylens.plans.results``).

Every transform takes and returns a ``DataFrame``; nothing is collected to
the driver.  ``staylens.jobs`` holds ready-made ``(spark, root)`` entry
points that read the Parquet tables under ``root``.
"""

__version__ = "0.1.0"
