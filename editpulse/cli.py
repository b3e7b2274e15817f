"""Command-line entry points for the library's jobs.

Examples (with ``spark-submit`` or plain ``python -m``)::

    python -m editpulse.cli ingest  --source s3://feed/ --output s3://edits/ --checkpoint s3://ck/ingest
    python -m editpulse.cli archive --source s3://feed/ --output s3://archive/ --checkpoint s3://ck/archive
    python -m editpulse.cli dedup   --source s3://feed/ --output s3://clean/ --checkpoint s3://ck/dedup
    python -m editpulse.cli windowed --analytic sliding_quietest_channel \\
        --source s3://feed/ --output s3://results/ --work s3://work/quietest --trigger "10 seconds"
    python -m editpulse.cli report --name top_topics_per_channel --data-dir s3://tables/ --output s3://out/

``--trigger available-now`` processes what is there and stops (a replay or a
backfill); a duration such as ``"10 seconds"`` keeps the stream running.
"""

from __future__ import annotations

import argparse

from editpulse.operators import analytics as A
from editpulse.operators import profiles as P
from editpulse.plans import reports
from editpulse.session import build_session, sized_for
from editpulse.streaming import feed_jobs as FJ
from editpulse.streaming.windowed import WindowedJob, run_windowed

# Analytics that can run live, by name.
WINDOWED = {
    "edits_per_channel": A.edits_per_channel,
    "edits_per_topic": A.edits_per_topic,
    "quietest_channel": A.quietest_channel,
    "busiest_channel": A.busiest_channel,
    "heavy_editor_count": A.heavy_editor_count,
    "hottest_word": A.hottest_word,
    "sliding_edits_per_channel": A.sliding_edits_per_channel,
    "sliding_quietest_channel": A.sliding_quietest_channel,
    "sliding_change_volume": A.sliding_change_volume,
    "sliding_hottest_topic": A.sliding_hottest_topic,
    "editor_sessions": P.editor_sessions,
}


def _trigger(text: str) -> dict:
    if text == "available-now":
        return {"available_now": True, "processing_time": None}
    return {"available_now": False, "processing_time": text}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="editpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "archive", "dedup"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default="available-now")
    w = sub.add_parser("windowed")
    w.add_argument("--analytic", required=True, choices=sorted(WINDOWED))
    w.add_argument("--source", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--work", required=True)
    w.add_argument("--lateness", default="15 minutes")
    w.add_argument("--trigger", default="available-now")
    r = sub.add_parser("report")
    r.add_argument("--name", required=True)
    r.add_argument("--data-dir", required=True)
    r.add_argument("--output", required=True)
    for name in ("ingest", "archive", "dedup", "windowed", "report"):
        sub.choices[name].add_argument(
            "--input-gb", type=float, default=None,
            help="size of the input, to size scan and shuffle partitions")
    args = parser.parse_args(argv)

    conf = sized_for(int(args.input_gb * (1 << 30))) if args.input_gb else None
    spark = build_session(app_name=f"editpulse-{args.command}", extra_conf=conf)
    if args.command == "report":
        getattr(reports, args.name)(spark, args.data_dir).write.parquet(args.output)
        return
    if args.command == "windowed":
        job = WindowedJob(args.source, args.output, args.work, args.lateness)
        handles = run_windowed(spark, job, WINDOWED[args.analytic], **_trigger(args.trigger))
        for q in handles:
            if q.isActive:
                q.awaitTermination()
        return
    start = {"ingest": FJ.ingest_feed_edits, "archive": FJ.archive_raw_feed,
             "dedup": FJ.stream_dedup_feed}[args.command]
    start(spark, args.source, args.output, args.checkpoint, **_trigger(args.trigger)).awaitTermination()


if __name__ == "__main__":
    main()
