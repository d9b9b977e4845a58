"""Command line: run a report or a job over a folder of seller tables.

    python -m sellerlens reports
    python -m sellerlens report bid_optimization --data /data/tables --out /out/bids.parquet
    python -m sellerlens job daily_profit_run --data /data/tables --out /out/profit
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys


def _reports() -> dict:
    from sellerlens import queries

    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = (
    "bid_optimization_run",
    "keyword_opportunity_run",
    "daily_profit_run",
    "keyword_snapshot_ingest",
    "ledger_ingest",
    "payout_posting_run",
    "product_economics_run",
    "purchase_order_costing_run",
    "period_performance_run",
    "shipped_orders_by_state_run",
    "flatten_purchase_orders",
    "campaign_daily_table",
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sellerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("reports", help="list report names")
    rep = sub.add_parser("report", help="compute one report")
    rep.add_argument("name")
    rep.add_argument("--data", required=True, help="folder holding the seller tables")
    rep.add_argument("--out", help="write the report here as Parquet (otherwise print rows)")
    rep.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    job = sub.add_parser("job", help="run a job that writes its tables")
    job.add_argument("name", choices=JOBS)
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True, help="output folder of the job")
    job.add_argument("--master", help="Spark master when not set by spark-submit")
    rep.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(sorted(_reports())))
        return 0

    from sellerlens.session import build_session

    spark = build_session(args.master)
    if args.command == "report":
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; see `python -m sellerlens reports`")
        df = reports[args.name](spark, args.data)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    from sellerlens.plans import jobs

    result = getattr(jobs, args.name)(spark, args.data, args.out)
    if hasattr(result, "schema"):
        result.show(truncate=False)
    else:
        print(json.dumps(result, default=str, indent=2))
    return 0


if __name__ == "__main__":
    sys.exit(main())
