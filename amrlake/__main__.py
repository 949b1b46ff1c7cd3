"""Command line: run one query over a data folder, or the full refresh.

    python -m amrlake list
    python -m amrlake query organism_summary --root /data/amr --show 20
    python -m amrlake query mic50_mic90 --root /data/amr --out /data/reports/mic50_mic90
    python -m amrlake query records_over_time --root /data/amr --stored /warehouse/amr_records \\
        --organism "Klebsiella pneumoniae" --years 2015 2024
    python -m amrlake refresh --root /data/amr
    python -m amrlake refresh --root /data/amr --live https://host/genome_amr/ https://host/genome/ --snapshots /data/downloads

A refresh replays the recorded pages of ``--root``, or with ``--live`` asks the record and metadata services.
Results are shown, or written as Parquet with ``--out``.  Set
``spark.checkpoint.dir`` (for example with ``--conf`` on ``spark-submit``) to a
shared folder for the queries that store tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from amrlake import queries
from amrlake.operators.core import DEFAULT_YEARS, Selection
from amrlake.plans.refresh import live_refresh
from amrlake.session import build_session, run_folder
from amrlake.sources.keyed_fetch import HttpTransport
from amrlake.sources.tables import Tables


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.endswith("_at") and not name.startswith("_")
    )


def query_options(args: argparse.Namespace) -> dict:
    """The stored table and the selection, as far as they are given."""
    options = {"stored": args.stored} if args.stored else {}
    if args.organism or args.years:
        organisms = tuple(args.organism) if args.organism else None
        options["selection"] = Selection(organisms, tuple(args.years or DEFAULT_YEARS))
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="amrlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("query", help="run one query")
    run.add_argument("name", choices=query_names())
    run.add_argument("--root", required=True, help="folder holding the source tables")
    run.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    run.add_argument("--stored", help="folder of a stored record table to read instead of the raw table")
    run.add_argument("--organism", action="append", help="organism of a dashboard panel; may be repeated")
    run.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"), help="years of a dashboard panel")
    refresh = sub.add_parser("refresh", help="download or replay, load, metadata, enrichment and reports")
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--live", nargs=2, metavar=("RECORDS_URL", "METADATA_URL"), help="download from these services")
    refresh.add_argument("--snapshots", help="with --live: folder that keeps the downloaded snapshots of all refreshes")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    if args.command == "query":
        options = query_options(args)
        unknown = options.keys() - inspect.signature(getattr(queries, args.name)).parameters
        if unknown:
            parser.error(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    spark = build_session()
    if args.command == "refresh" and args.live:
        records_url, metadata_url = args.live
        tables, transport = Tables(spark, args.root), HttpTransport(metadata_url)
        folder = run_folder(spark, "refresh")
        live_refresh(spark, tables, folder, transport, args.snapshots, {"base_url": records_url}).show(100, truncate=False)
        return 0
    if args.command == "refresh":
        queries.refresh_all(spark, args.root).show(truncate=False)
        return 0
    result = getattr(queries, args.name)(spark, args.root, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
