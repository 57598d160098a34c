"""Run one named job from the command line and write its result.

    spark-submit classfund/plans/run.py find_by_need --root s3a://bucket/data \\
        --out s3a://bucket/reports/need --param state=Texas

Parameters are passed as ``name=value``; integers and dates (YYYY-MM-DD) are
converted. The result is written as Parquet (or ``--format json|csv``) to a
new folder; without ``--out`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import re
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from classfund.plans import jobs
from classfund.session import build_session


def job_names() -> list[str]:
    """Every public job of ``classfund.plans.jobs``."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def parse_value(text: str, kind: str = ""):
    """The value of a parameter declared as ``kind``; ids and zips stay text."""
    if kind.startswith("str"):
        return text
    if re.fullmatch(r"-?[0-9]+", text):
        return int(text)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return dt.date.fromisoformat(text)
    return text


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(description="Run one classfund job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--root", required=True, help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="new folder for the result; shows rows when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is omitted")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    kinds = {k: str(p.annotation) for k, p in inspect.signature(getattr(jobs, args.job)).parameters.items()}
    spark = spark or build_session(app_name=f"classfund-{args.job}")
    result = getattr(jobs, args.job)(spark, args.root, **{k: parse_value(v, kinds.get(k, "")) for k, v in params.items()})
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
