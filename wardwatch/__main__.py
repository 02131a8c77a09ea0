"""Run one job from the command line.

    python -m wardwatch occupancy_report /data/hospital --show 20
    python -m wardwatch access_audit /data/hospital --out /out/audit
    python -m wardwatch export_occupancy_report /data/hospital --out /out/report --format csv

The result is shown (``--show``) or written as Parquet (``--out``); the export job
writes in its own ``--format``.
"""

from __future__ import annotations

import argparse
import inspect

from wardwatch.plans import access, bed_returns, census, diagnostics, history, loading, occupancy, report
from wardwatch.session import build_session
from wardwatch.streaming import access as streaming_access
from wardwatch.streaming import bed_returns as streaming_bed_returns
from wardwatch.streaming import census as streaming_census

MODULES = (
    loading, census, occupancy, diagnostics, report, access, bed_returns, history,
    streaming_access, streaming_census, streaming_bed_returns,
)


def jobs() -> dict:
    """Every job function ``(spark, source_dir)`` by name; other parameters have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and [p.name for p in params[:2]] == ["spark", "source_dir"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:])
            )
            if runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="wardwatch", description="Run a wardwatch job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here (Parquet, or --format for exports)")
    parser.add_argument("--format", default="parquet", help="export format: parquet, csv or json")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    fn = available[args.job]
    if args.job == "export_occupancy_report":
        df = fn(spark, args.source_dir, path=args.out, fmt=args.format)
    else:
        df = fn(spark, args.source_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
