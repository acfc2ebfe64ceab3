"""Command line: build and write partner reports with Spark.

    python -m partnerlens.cli report --tables DIR --out DIR \
        --country ua --partner NORDA --data-start 2025-09-01 --as-of 2026-02-11
    python -m partnerlens.cli requests --tables DIR --out DIR
    python -m partnerlens.cli scorecard --tables DIR --out DIR [scope options]

``report`` writes one JSON document for the partner; ``requests`` writes one
document per row of the ``report_requests`` table; ``scorecard`` writes the
full store-by-week scorecard as JSON lines. ``--as-of`` defaults to today.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime, timezone

from partnerlens.operators.scorecard import store_scorecard
from partnerlens.plans.report import partner_report, write_report
from partnerlens.plans.scope import AllPartners, Partner, Requests
from partnerlens.session import build_session
from partnerlens.sources.sinks import write_json
from partnerlens.sources.tables import REPORT_KEY_CHECKS, load_tables


def _scope(args):
    as_of = date.fromisoformat(args.as_of) if args.as_of else date.today()
    start = date.fromisoformat(args.data_start)
    if args.partner is None:
        return AllPartners(start, as_of)
    return Partner(args.country, args.partner, start, as_of, args.display)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partnerlens")
    parser.add_argument("command", choices=["report", "requests", "scorecard"])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (replaced)")
    parser.add_argument("--country", default="ua")
    parser.add_argument("--partner", default=None, help="partner group; every partner if omitted")
    parser.add_argument("--display", default=None, help="partner name shown on the report")
    parser.add_argument("--data-start", default="2025-09-01")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tables = load_tables(spark, args.tables, validate_keys=REPORT_KEY_CHECKS)
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M UTC")
    if args.command == "report":
        write_report(partner_report(tables, _scope(args), generated_at=stamp), args.out)
    elif args.command == "requests":
        write_report(partner_report(tables, Requests(), generated_at=stamp), args.out)
    else:
        write_json(store_scorecard(tables, _scope(args)), args.out)


if __name__ == "__main__":
    main()
