"""Command-line entry point, for ``spark-submit`` or ``python -m ordermart``.

    python -m ordermart refresh SOURCE [--start yyyyMMdd] [--end yyyyMMdd]
    python -m ordermart resume  SOURCE [--start yyyyMMdd] [--end yyyyMMdd]
    python -m ordermart run     MODULE.FUNCTION SOURCE

``refresh`` rebuilds the given days (default: yesterday) and prints rows per
table and day; ``resume`` finishes the latest stopped run of that range;
``run`` calls one job, e.g. ``build.merchant_report_job`` or
``reporting.daily_kpis``, and prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import importlib

from ordermart.session import build_session
from ordermart.sources.sinks import Warehouse

JOB_MODULES = ("blocks", "build", "history", "loads", "predictive", "refresh", "reporting", "views")


def _warehouse(spark, args) -> Warehouse | None:
    if args.database and args.root:
        return Warehouse(spark, args.database, args.root)
    if args.database or args.root:
        raise SystemExit("--database and --root go together")
    return None


def _job(name: str):
    module_name, _, func = name.partition(".")
    if module_name == "streaming":
        module = importlib.import_module("ordermart.streaming.jobs")
    elif module_name in JOB_MODULES:
        module = importlib.import_module(f"ordermart.jobs.{module_name}")
    else:
        raise SystemExit(f"unknown job module {module_name!r}; one of {', '.join(JOB_MODULES)}, streaming")
    if not hasattr(module, func):
        raise SystemExit(f"no job {func!r} in {module_name}")
    return getattr(module, func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "resume"):
        p = sub.add_parser(command)
        p.add_argument("source")
        p.add_argument("--start")
        p.add_argument("--end")
        p.add_argument("--allow-snapshot-conflicts", action="store_true")
        p.add_argument("--database")
        p.add_argument("--root")
    p = sub.add_parser("run")
    p.add_argument("job")
    p.add_argument("source")
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    from ordermart.jobs import refresh

    if args.command == "run":
        _job(args.job)(spark, args.source).show(args.rows, truncate=False)
        return
    action = refresh.refresh if args.command == "refresh" else refresh.resume_refresh
    counts = action(
        spark,
        args.source,
        _warehouse(spark, args),
        start=args.start,
        end=args.end,
        allow_snapshot_conflicts=args.allow_snapshot_conflicts,
    )
    counts.orderBy("table_name", "day_id").show(1000, truncate=False)


if __name__ == "__main__":
    main()
