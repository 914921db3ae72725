"""Command line: load a delivery of sheets into a new version of the registry tables.

    python -m matricula load --sheets DIR --out DIR [--previous RUN_DIR | --stores DIR]
    python -m matricula load --workbooks DIR --catalogue PARQUET --out DIR [...]

``--sheets`` holds ``institution_sheet``, ``hierarchy_sheet`` and ``enrolment_sheet`` as
Parquet; ``--workbooks`` holds .xlsx files, which the catalogue lists with their kind and arrival
(src_file, sheet_kind, received_at); ``--previous`` continues from an earlier run folder (its manifest names the
current version of every table); ``--stores`` starts from stored tracks, students,
enrolments and years (``track_store`` ... ``year_store``). Prints the load report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    from matricula.plans.delivery import load_delivery
    from matricula.plans.load import Sheets, empty_tables, read_run, stored_tables, write_load
    from matricula.session import work_root
    from matricula.sources.tables import STORES, table_path

    parser = argparse.ArgumentParser(prog="matricula")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load a delivery of sheets")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--sheets")
    source.add_argument("--workbooks")
    load.add_argument("--catalogue")
    load.add_argument("--out", required=True)
    start = load.add_mutually_exclusive_group()
    start.add_argument("--previous")
    start.add_argument("--stores")
    args = parser.parse_args(argv)
    if args.workbooks and not args.catalogue:
        parser.error("--workbooks needs --catalogue")

    spark = SparkSession.builder.appName("matricula-load").getOrCreate()
    work_root(spark)
    paths = None
    if args.previous:
        current, paths = read_run(spark, args.previous)
    elif args.stores:
        current = stored_tables(spark, args.stores)
        paths = {name: [table_path(args.stores, store)] for name, store in STORES.items()}
    else:
        current = empty_tables()
    if args.workbooks:
        result = load_delivery(spark, args.workbooks, spark.read.parquet(args.catalogue), args.out, current, paths)
    else:
        result = write_load(spark, Sheets.read(spark, args.sheets), args.out, current, paths)
    result.report(spark).orderBy("entity", "status").show(64, truncate=False)


if __name__ == "__main__":
    main()
