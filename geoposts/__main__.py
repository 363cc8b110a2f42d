"""Run one named analysis over a folder of tables and write its result.

    python -m geoposts tag_stats_by_uses /data/posts /data/out/tags --format parquet

The folder holds ``post_records``, ``post_feed`` and ``sample_lines`` as
Parquet tables.  ``--list`` prints the available analyses.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from geoposts.plans import queries

HELPERS = {"table", "raw_records", "feed_lines", "posts", "cluster_map"}


def analyses() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and name not in HELPERS and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m geoposts", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="name of the analysis")
    parser.add_argument("tables", nargs="?", help="folder holding the tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    found = analyses()
    if args.list or not args.analysis:
        print("\n".join(sorted(found)))
        return 0
    if args.analysis not in found or not args.tables or not args.output:
        parser.error("give a known analysis, a tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"geoposts {args.analysis}").getOrCreate()
    result = found[args.analysis](spark, args.tables)
    writer = result.write
    if args.format == "csv":
        array_cols = [f.name for f in result.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
        from pyspark.sql import functions as F

        writer = result.withColumns({c: F.to_json(c) for c in array_cols}).write.option("header", True)
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
