"""Run one analysis over a folder of Parquet tables and write its result as Parquet.

    python -m oeekit kpi_summary /data/tables /data/out/kpis
    spark-submit --py-files oeekit.zip oeekit/__main__.py downtime_pareto /data/tables /data/out/pareto

The analysis names are those of `oeekit.plans.tables` without the `_table` suffix.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from oeekit.plans import tables


def available() -> list[str]:
    return sorted(n[: -len("_table")] for n in dir(tables) if n.endswith("_table") and callable(getattr(tables, n)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="oeekit", description="Run one OEE analysis over a folder of Parquet tables.")
    parser.add_argument("analysis", choices=available())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"oeekit-{args.analysis}").getOrCreate()
    result = getattr(tables, f"{args.analysis}_table")(spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
