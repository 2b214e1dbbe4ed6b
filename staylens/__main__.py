"""Command line: run a batch job or the visit-count stream.

    spark-submit --py-files staylens.zip -m staylens run popular_stay_types \\
        --root /data/hotels --out /data/reports/popular

    spark-submit ... -m staylens stream --root /data/hotels --landing /landing/bookings \\
        --checkpoint /shared/checkpoints/visits --kafka-servers broker:9092 --topic stay_visit_counts

``run`` writes a job's result as Parquet (or shows it with ``--show N``).
``stream`` starts the seeded visit-count stream and waits for it; messages
go to Kafka or, with ``--messages``, to a Parquet message log.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from staylens import jobs


def batch_jobs() -> dict:
    """Every ``(spark, root)`` job in :mod:`staylens.jobs`."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and name not in {"stored_seed", "seed_by_hotel", "new_results_table"}:
            found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="staylens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("--root", required=True, help="folder holding the <table>.parquet tables, or catalog:<schema>")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N rows instead")
    run.add_argument("--table", help="results table in the session catalog (results and ranking jobs)")

    stream = sub.add_parser("stream", help="start the seeded visit-count stream")
    stream.add_argument("--root", required=True, help="folder holding the history tables for the seed")
    stream.add_argument("--landing", required=True, help="folder booking files land in")
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    stream.add_argument("--glob", default="*c000", help="accepted file names")
    stream.add_argument("--interval", default="10 seconds", help="micro-batch interval")
    stream.add_argument("--drain", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    stream.add_argument("--state-partitions", type=int, default=None, help="state partitions of a new checkpoint")
    stream.add_argument("--messages", help="Parquet message log folder")
    stream.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    stream.add_argument("--topic", default="stay_visit_counts")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"staylens-{args.command}").getOrCreate()
    if args.command == "run":
        job = batch_jobs()[args.job]
        if args.table and "table" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not take --table")
        df = job(spark, args.root, table=args.table) if args.table else job(spark, args.root)
        if args.show:
            df.show(args.show, truncate=False)
        elif args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            parser.error("give --out or --show")
        return

    from staylens.streaming import visits
    from staylens.streaming.sinks import KafkaSink, ParquetLogSink

    if args.kafka_servers:
        sink = KafkaSink(args.kafka_servers, args.topic)
    elif args.messages:
        sink = ParquetLogSink(args.messages)
    else:
        parser.error("give --kafka-servers or --messages")
    query = visits.start_visit_counts(
        visits.landed_bookings(spark, args.landing, args.glob, args.max_files),
        args.checkpoint,
        seed=jobs.stored_seed(spark, args.root, args.checkpoint),
        message_sink=sink,
        trigger={"availableNow": True} if args.drain else {"processingTime": args.interval},
        name="visit_counts",
        state_partitions=args.state_partitions,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


if __name__ == "__main__":
    main()
