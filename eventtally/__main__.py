"""Run one named query as a batch job.

    spark-submit --py-files eventtally.zip -m eventtally activity_queries.minute_action_counts /data/tables \\
        --out /data/out/minutes --format parquet

``QUERY`` is ``<module>.<function>`` of a query module in ``eventtally.plans`` (``activity_queries``,
``click_queries``, ``pair_queries``, ``job_queries``). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

QUERY_MODULES = ("activity_queries", "click_queries", "pair_queries", "job_queries")


def resolve(name: str):
    module_name, _, function = name.partition(".")
    if module_name not in QUERY_MODULES or not function:
        raise SystemExit(f"query must be one of {QUERY_MODULES} followed by .<function>, not {name!r}")
    module = importlib.import_module(f"eventtally.plans.{module_name}")
    query = getattr(module, function, None)
    if query is None or function.startswith("_"):
        raise SystemExit(f"no query {function!r} in {module_name}")
    return query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventtally", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="<module>.<function>, for example click_queries.ctr_blocks")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventtally {args.query}").getOrCreate()
    result = resolve(args.query)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
