"""Command line: run the warehouse jobs.

    python -m starmart refresh --input <flat records> --output <folder> [--input-format csv|lines]
    python -m starmart build-star --input <flat records> --output <folder>
    python -m starmart reports --star <folder> --output <folder> [--year 2019]

Spark settings come from the usual places (spark-submit, spark-defaults);
the recommended ones are applied where unset.
"""

from __future__ import annotations

import argparse
import json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load records, write the star and the seven reports")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--input-format", choices=["parquet", "csv", "lines"], default="parquet")
    refresh.add_argument("--star-format", choices=["parquet", "csv"], default="parquet")
    refresh.add_argument("--year", type=int, default=2019)
    refresh.add_argument("--strict", action="store_true", help="stop on dimension keys with several rows")
    build = sub.add_parser("build-star", help="load records and store the star")
    build.add_argument("--input", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--input-format", choices=["parquet", "csv", "lines"], default="parquet")
    reports = sub.add_parser("reports", help="write the seven reports from a stored star")
    reports.add_argument("--star", required=True)
    reports.add_argument("--output", required=True)
    reports.add_argument("--year", type=int, default=2019)
    args = parser.parse_args(argv)

    from starmart.plans import jobs
    from starmart.plans import reports as rep
    from starmart.session import build_session
    from starmart.sources import store

    spark = build_session("starmart")
    if args.command == "refresh":
        out = jobs.full_refresh(
            spark, args.input, args.output, args.input_format, args.star_format, args.year,
            on_conflict="error" if args.strict else "keep",
        )
    elif args.command == "build-star":
        out = jobs.build_and_store(spark, jobs.read_input(spark, args.input, args.input_format), args.output)
    else:
        view = rep.star_view(store.load_star(spark, args.star))
        _, out = jobs.export_reports(spark, view, args.output, args.year)
    for row in out.collect():
        print(json.dumps(row.asDict()))


if __name__ == "__main__":
    main()
