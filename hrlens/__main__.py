"""Command line: run one named job over a folder of extracts.

    python -m hrlens refresh_hr_reporting /data/hr/2025-12
    python -m hrlens workforce_monthly_region /data/hr/2025-12 --show 20
    python -m hrlens recruiting_monthly_region /data/hr/2025-12 --out /data/out/recruiting
    python -m hrlens load_snapshot_month /data/hr/2025-12 --month 2025-12-01
    python -m hrlens show_published_dataset /data/hr/2025-12 --dataset headcount_segments
    python -m hrlens ask_stored_datasets /data/hr/2025-12 --question "SELECT max(month_start) FROM workforce_monthly_region"

Without ``--out`` the result is shown; with it, the result is written as
Parquet to a new folder (the command refuses to write into an existing one).
"""

from __future__ import annotations

import argparse
import datetime
import inspect

from hrlens import jobs
from hrlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "tables"
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hrlens", description="Run an hrlens job over a folder of extracts.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <extract>.parquet or <extract>.csv files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    for name, meaning in (("start", "first reporting day"), ("as-of", "day that ages are counted to"), ("month", "month to load")):
        parser.add_argument(f"--{name}", type=datetime.date.fromisoformat, help=f"{meaning}, as yyyy-mm-dd")
    parser.add_argument("--dataset", help="published dataset to read")
    parser.add_argument("--question", help="SQL query over the published datasets")
    parser.add_argument("--max-unreadable-share", type=float, help="largest share of unreadable dates in an accepted extract")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: getattr(args, name) for name in ("start", "as_of", "month", "dataset", "question", "max_unreadable_share") if getattr(args, name) is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    spark = build_session(args.master)
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
