"""Command-line runner, for ``spark-submit -m questlog`` style deployments.

    python -m questlog land   --family buy --records DIR --output DIR --checkpoint DIR [--available-now]
    python -m questlog land   --family user --kafka-servers HOST:PORT --output DIR --checkpoint DIR
    python -m questlog decide --requests DIR --base DIR --checkpoint DIR [--available-now]
    python -m questlog job    replay_request_log --folder DIR [--output DIR]
"""

from __future__ import annotations

import argparse

from questlog.operators import topic
from questlog.plans import cohort_jobs, event_jobs, history_jobs, request_jobs, store_jobs, stream_jobs, topic_jobs
from pyspark.sql import SparkSession

from questlog.session import build_session, prepare
from questlog.streaming import extract_jobs, stateful

JOB_MODULES = (topic_jobs, event_jobs, request_jobs, cohort_jobs, history_jobs, store_jobs, stream_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="questlog")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land one event family from the topic into Parquet")
    land.add_argument("--family", choices=sorted(topic.FAMILIES), required=True)
    land.add_argument("--records", help="folder of Parquet broker records")
    land.add_argument("--file-filter", default=None)
    land.add_argument("--kafka-servers", default=None)
    land.add_argument("--topic", default="events")
    land.add_argument("--output", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--available-now", action="store_true")
    land.add_argument("--trigger", default="10 seconds")
    land.add_argument("--on-malformed", choices=[topic.DROP, topic.FAIL], default=topic.DROP)

    decide = sub.add_parser("decide", help="decide streamed requests and keep player state")
    decide.add_argument("--requests", required=True, help="folder of request-log Parquet files")
    decide.add_argument("--base", required=True, help="folder for decisions and state tables")
    decide.add_argument("--checkpoint", required=True)
    decide.add_argument("--idle-rule", default="elapsed")
    decide.add_argument("--available-now", action="store_true")

    job = sub.add_parser("job", help="run one batch job and write or show its result")
    job.add_argument("name")
    job.add_argument("--folder", required=True, help="folder holding the game's tables")
    job.add_argument("--output", default=None, help="write the result as Parquet here")

    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else prepare(SparkSession.builder.getOrCreate())

    if args.command == "land":
        family = topic.FAMILIES[args.family]
        if args.kafka_servers:
            src = extract_jobs.kafka_source(spark, args.kafka_servers, args.topic)
        else:
            src = extract_jobs.record_file_source(spark, args.records, file_filter=args.file_filter)
        q = extract_jobs.start_family_job(src, family, args.output, args.checkpoint,
                                          processing_time=args.trigger, available_now=args.available_now,
                                          on_malformed=args.on_malformed)
        q.awaitTermination()
    elif args.command == "decide":
        src = stateful.request_file_source(spark, args.requests)
        q = stateful.start_request_stream(src, args.base, args.checkpoint, args.idle_rule,
                                          available_now=args.available_now)
        q.awaitTermination()
    else:
        result = find_job(args.name)(spark, args.folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
