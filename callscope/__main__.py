"""Run one job from the command line.

    python -m callscope <job> <landing-folder> [--out PATH] [--show N]
        [--start DATE] [--end DATE] [--campaign NAME ...] [--area-code CODE ...]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a new folder. Reports can be limited to a period, to campaigns and
to area codes. ``python -m callscope --list`` lists the jobs. The
session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings apply; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from pyspark.sql import SparkSession

from callscope import jobs


# Functions of (spark, folder) in ``callscope.jobs`` that open state rather
# than return a report.
_HELPERS = {"open_folder", "incremental_store"}

# Jobs about export files, loads, and the default filters; these take no choice of calls.
_UNFILTERED = {
    "export_manifest", "header_mapping_audit", "parse_export_lines", "quarantined_lines", "reload_calls", "export_file_triage",
    "csv_landing", "nightly_refresh", "incremental_call_load", "filter_calls",
}


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _HELPERS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m callscope", description="Run one callscope job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="landing folder with export_files, call_records, dialer_vocabulary")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--start", type=date.fromisoformat, help="first day of the calls, as 2026-01-31")
    parser.add_argument("--end", type=date.fromisoformat, help="last day of the calls")
    parser.add_argument("--campaign", action="append", default=[], help="only this campaign; may be repeated")
    parser.add_argument("--area-code", action="append", default=[], help="only this area code; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    given = {"start": args.start, "end": args.end, "campaigns": args.campaign, "ddds": args.area_code}
    choice = {name: value for name, value in given.items() if value}
    if choice and args.job in _UNFILTERED:
        parser.error(f"{args.job} takes no period, campaigns or area codes")
    spark = SparkSession.builder.appName(f"callscope-{args.job}").getOrCreate()
    job, calls = registry[args.job], args.folder
    if choice:
        calls = jobs.open_folder(spark, args.folder).chosen(**choice)
    # Some reports also name the period in their text.
    df = job(spark, calls, **{name: choice[name] for name in inspect.signature(job).parameters if name in choice})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
