"""Command line: ``python -m gridstats JOB SOURCE_DIR [options]``.

Runs one job from :mod:`gridstats.jobs` over a folder of play-by-play Parquet
files and shows the result, or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from gridstats import jobs
from gridstats.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"] and inspect.signature(fn).return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridstats", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--year", type=int)
    parser.add_argument("--week", type=int)
    parser.add_argument("--season-type")
    parser.add_argument("--position")
    parser.add_argument("--stat", help="ranked column, for leaderboard")
    parser.add_argument("--name", help="player name, for player_season_report")
    parser.add_argument("--store-dir", help="store folder for jobs that write tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=40, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    options = {
        "year": args.year, "week": args.week, "season_type": args.season_type,
        "position": args.position, "stat": args.stat, "name": args.name, "store_dir": args.store_dir,
    }
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    result = fn(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
