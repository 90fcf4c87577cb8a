"""Command line: run one job over a folder of tables.

    python -m loganomaly JOB TABLES_DIR [--date D] [--root R] [--results R] [--address A] [--out PATH] [--show N]

or, on a cluster, ``spark-submit loganomaly/__main__.py JOB TABLES_DIR ...``.
The job's result is written as Parquet to ``--out`` (replacing it), or its
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from loganomaly.plans import analysis, attacks, batch, landing, periods, reports, scheduled, streams

MODULES = (reports, batch, landing, analysis, attacks, periods, scheduled, streams)


def jobs() -> dict:
    """Every public job ``(spark, tables_dir, ...) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = {p.name for p in params[2:] if p.default is inspect.Parameter.empty}
            reads = [p.name for p in params[:2]]
            runnable = reads in (["spark", "tables_dir"], ["spark", "source"]) and required <= {"date", "root"}
            if runnable and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="loganomaly", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder of the tables, or the landing folder or files of run_landing_area and run_landed_files")
    parser.add_argument("--date", help="batch date for jobs that take one (yyyy-MM-dd)")
    parser.add_argument("--root", help="output root for jobs that write stores")
    parser.add_argument("--results", help="published results store that dashboard reports read")
    parser.add_argument("--address", help="client address that erase_client removes")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.date and "date" in params:
        kwargs["date"] = args.date
    if args.root and "root" in params:
        kwargs["root"] = args.root
    if args.results and "results" in params:
        kwargs["results"] = args.results
    if args.address and "address" in params:
        kwargs["address"] = args.address
    missing = [n for n, p in list(params.items())[2:] if p.default is inspect.Parameter.empty and n not in kwargs]
    if missing:
        parser.error(f"{args.job} needs " + " and ".join(f"--{n}" for n in missing))
    spark = SparkSession.builder.appName(f"loganomaly-{args.job}").getOrCreate()
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
