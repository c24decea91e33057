"""Command line: run a job over a tables folder and write its output.

    python -m shelfcast.cli ingest   --tables DIR --out DIR
    python -m shelfcast.cli profile  --tables DIR --out DIR
    python -m shelfcast.cli compare-forecasters --tables DIR --out DIR
    python -m shelfcast.cli compare-pooled      --tables DIR --out DIR
    python -m shelfcast.cli score-forecasts     --tables DIR --out DIR
    python -m shelfcast.cli job MODULE.FUNCTION --tables DIR --out DIR [--format parquet|csv|json]

``job`` runs any function of ``shelfcast.jobs`` (for example
``series.seasonal_naive``) and writes the DataFrame it returns. On a
cluster, submit this module with ``spark-submit`` and set
``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import os

from shelfcast.session import build_session, checkpoint_dir


def _write(df, path: str, fmt: str) -> None:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    else:
        w.parquet(path)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="shelfcast")
    ap.add_argument("command", choices=["ingest", "profile", "compare-forecasters", "compare-pooled",
                                        "score-forecasts", "job"])
    ap.add_argument("name", nargs="?", help="for 'job': MODULE.FUNCTION under shelfcast.jobs")
    ap.add_argument("--tables", required=True, help="folder with pos_weekly/product_attrs/forecasts")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)

    spark = build_session(master=args.master)
    checkpoint_dir(spark)
    from shelfcast.plans import scoring as sc
    from shelfcast.sources import tables

    if args.command == "ingest":
        from shelfcast.sources.forecasts import ingest_forecasts
        from shelfcast.sources.products import ingest_product_attrs
        from shelfcast.sources.sales import ingest_pos_weekly

        ingest_pos_weekly(spark, tables.table_path(args.tables, tables.SALES)).write(os.path.join(args.out, "sales"))
        ingest_product_attrs(spark, tables.table_path(args.tables, tables.PRODUCTS)).write(
            os.path.join(args.out, "products"))
        ingest_forecasts(spark, tables.table_path(args.tables, tables.FORECASTS)).write(
            os.path.join(args.out, "forecasts"))
    elif args.command == "profile":
        from shelfcast.jobs.profiling import profile_dataset
        from shelfcast.operators.profile import write_profile_csv

        write_profile_csv(profile_dataset(spark, args.tables), os.path.join(args.out, "profile"))
    elif args.command in ("compare-forecasters", "compare-pooled", "score-forecasts"):
        if args.command == "compare-forecasters":
            from shelfcast.jobs.series import compare_forecasters as run
        elif args.command == "compare-pooled":
            from shelfcast.jobs.pooled import compare_pooled_models as run
        else:
            from shelfcast.jobs.scoring import leaderboard as run
        board = run(spark, args.tables).checkpoint(eager=True) if args.command != "score-forecasts" \
            else run(spark, args.tables)
        _write(board, os.path.join(args.out, "leaderboard"), "json")
        sc.write_run_record(sc.run_record(board), os.path.join(args.out, "run_record"))
    else:
        if not args.name or "." not in args.name:
            ap.error("job needs MODULE.FUNCTION, e.g. series.seasonal_naive")
        module, func = args.name.rsplit(".", 1)
        fn = getattr(importlib.import_module(f"shelfcast.jobs.{module}"), func)
        _write(fn(spark, args.tables), os.path.join(args.out, func), args.format)


if __name__ == "__main__":
    main()
