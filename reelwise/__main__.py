"""Run one job from the command line.

    python -m reelwise JOB DATA_DIR [--out PATH] [--show N]

``DATA_DIR`` holds the tables as ``<name>.parquet``. The result is written
as Parquet to ``--out`` when given, otherwise its first ``--show`` rows are
printed. Settings (master, ``spark.checkpoint.dir``, memory) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelwise.plans import ingesting, loading, refresh, reporting, serving, training, watching

JOBS = {
    "watch_time": watching.watch_time,
    "watch_time_stage": watching.watch_time_stage,
    "metadata_stage": watching.metadata_stage,
    "watch_ratio_stage": watching.watch_ratio_stage,
    "movie_popularity": watching.movie_popularity,
    "anonymous_top_movies": watching.anonymous_top_movies,
    "canonical_ids": watching.canonical_ids,
    "result_page": watching.result_page,
    "recommend_lists": training.recommend_lists,
    "als_tuning": training.als_tuning,
    "recommendation_refresh": refresh.recommendation_refresh,
    "report_suite": reporting.report_suite,
    "top_movies_by_views": reporting.top_movies_by_views,
    "top_users_by_movies": reporting.top_users_by_movies,
    "top_users_by_progress": reporting.top_users_by_progress,
    "approx_top_users_by_movies": reporting.approx_top_users_by_movies,
    "playback_batch_ingest": ingesting.playback_batch_ingest,
    "playback_stream_ingest": ingesting.playback_stream_ingest,
    "stream_watch_time": ingesting.stream_watch_time,
    "event_validate": ingesting.event_validate,
    "ratings_backfill_events": loading.ratings_backfill_events,
    "watch_time_with_backfill": loading.watch_time_with_backfill,
    "views_progress_load": loading.views_progress_load,
    "recs_lookup": serving.recs_lookup,
    "latest_per_user": serving.latest_per_user,
    "recs_csv_export": serving.recs_csv_export,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelwise-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
