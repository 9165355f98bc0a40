"""Command line: run one job over a landed folder.

    python -m gapscope market_gap /data/landed --show 20
    python -m gapscope full_refresh /data/landed --output-root s3://bucket/gapscope
    python -m gapscope --list
"""

from __future__ import annotations

import argparse
import inspect

from gapscope.jobs import analytics, dashboard, dashboard_session, history, market, portals, quality, staging, streams

MODULES = (staging, market, dashboard, dashboard_session, quality, history, portals, streams, analytics)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "landed_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="gapscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("landed_dir", nargs="?")
    parser.add_argument("--output-root", help="folder for written tables (default: inside the warehouse folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="also write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    from gapscope.session import CLUSTER_SETTINGS

    builder = SparkSession.builder.appName(f"gapscope-{args.job}").config("spark.ui.showConsoleProgress", "false")
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    if args.output_root and "output_root" in inspect.signature(fn).parameters:
        kwargs["output_root"] = args.output_root
    result = fn(spark, args.landed_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
