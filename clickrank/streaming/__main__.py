"""Run a streaming job: ``python -m clickrank.streaming <job> <source> --output PATH --checkpoint PATH``.

Behaviour and access-log jobs read files as they arrive in a folder, either line
tables (``--lines``) or raw text (``--text``).  Topic jobs read a live topic
(``--servers`` and ``--topic``) or a folder of kept records (``--records``).

The job handles what has arrived and stops; a later start on the same
checkpoint goes on from there.  With ``--every "10 seconds"`` it keeps running.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickrank.sources.topics import read_topic
from clickrank.streaming import jobs, shoppers
from clickrank.streaming.sources import line_file_stream, text_file_stream, topic_record_stream

LINE_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "item_window_counts": jobs.item_window_counts_stream,
    "hot_items": jobs.hot_items_stream,
    "requests": jobs.access_log_stream_ingest,
    "page_window_counts": jobs.page_window_counts_stream,
    "hot_pages": jobs.hot_pages_stream,
}
TOPIC_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "topic_events": jobs.behavior_topic_ingest,
    "topic_rejects": jobs.behavior_topic_rejects_stream,
    "topic_item_window_counts": jobs.item_window_counts_topic_stream,
    "topic_hot_items": jobs.hot_items_topic_stream,
    "hot_items_report": jobs.hot_items_topic_report,
    "cart_reminders": shoppers.cart_reminders_stream,
    "credited_purchases": shoppers.credited_purchases_stream,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m clickrank.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(LINE_JOBS | TOPIC_JOBS))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", metavar="FOLDER", help="line tables")
    source.add_argument("--text", metavar="FOLDER", help="raw text files")
    source.add_argument("--records", metavar="FOLDER", help="kept topic records")
    source.add_argument("--servers", metavar="HOST:PORT", help="brokers of a live topic")
    parser.add_argument("--topic")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", metavar="INTERVAL", help="keep running, with a micro-batch this often")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    # Passed to the job only if given; its own defaults hold otherwise.
    given = {"default": argparse.SUPPRESS}
    parser.add_argument("--delay", help="tolerated disorder, such as '1 minute'", **given)
    parser.add_argument("--top", dest="n", type=int, help="ranks per window", **given)
    parser.add_argument("--on-error", choices=("drop", "fail"), help="what an invalid line does", **given)
    parser.add_argument("--print", dest="print_blocks", action="store_true", help="also print each leaderboard", **given)
    parser.add_argument("--state-partitions", type=int, **given)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> StreamingQuery:
    parser = _parser()
    args = parser.parse_args(argv)
    job = (LINE_JOBS | TOPIC_JOBS)[args.job]
    options = {
        name: getattr(args, name)
        for name in ("delay", "n", "on_error", "print_blocks", "state_partitions")
        if hasattr(args, name)
    }
    if refused := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take {', '.join(sorted(refused))}")
    if (args.job in LINE_JOBS) != bool(args.lines or args.text):
        parser.error(f"{args.job} reads {'--lines or --text' if args.job in LINE_JOBS else '--records or --servers'}")
    if args.servers and not args.topic:
        parser.error("--servers needs --topic")

    if spark is None:
        builder = SparkSession.builder.appName(f"clickrank-{args.job}")
        for setting in args.conf:
            key, _, value = setting.partition("=")
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.lines:
        stream = line_file_stream(spark, args.lines)
    elif args.text:
        stream = text_file_stream(spark, args.text)
    elif args.records:
        stream = topic_record_stream(spark, args.records)
    else:
        stream = read_topic(spark, args.servers, args.topic, args.starting_offsets)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query = job(stream, args.output, args.checkpoint, trigger=trigger, **options)
    query.awaitTermination()
    return query


if __name__ == "__main__":
    main()
