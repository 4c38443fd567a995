"""Run one job over a folder of tables and write its result.

    python -m emplens extract_company_reviews --root /data/tables --out /data/out/reviews
    python -m emplens --list

Jobs are the functions of ``emplens.plans.jobs`` that take ``(spark, root)``. The result
is written as Parquet (or CSV with a header) and overwrites ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from emplens.plans import jobs
from emplens.session import get_session


def available_jobs() -> dict:
    """Every job that takes exactly (spark, root) plus optional parameters."""
    out = {}
    for name in jobs.__all__:
        fn = getattr(jobs, name)
        if not callable(fn) or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    """Parse the arguments, run the job and write its result; return the exit code."""
    parser = argparse.ArgumentParser(prog="emplens", description="Run one emplens job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="output folder (overwritten)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet",
                        help="csv suits results without array columns")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not args.root or not args.out:
        parser.error("give a job from --list, --root and --out")
    spark = get_session(f"emplens-{args.job}")
    result = names[args.job](spark, args.root)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
