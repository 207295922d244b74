"""Run one job from the command line.

    python -m rebill JOB TABLES_DIR [--ids 1,2,3] [--store FOLDER] [--years 2019,2020] [--out FOLDER] [--master URL]

JOB is a job of ``rebill.plans.jobs`` (for example ``validate_invoices``) and
TABLES_DIR the folder holding ``<table>.parquet``.  The result is written as
Parquet to FOLDER, or its row count is printed.  ``--ids``, ``--store`` (a
snapshot store) and ``--years`` go to jobs that take them.  Jobs that write their own
outputs do so below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        takes_folder = [p.name for p in params[:2]] == ["spark", "tables_dir"]
        rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
        returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
        public = fn.__module__ == jobs.__name__ and not name.startswith("_")
        if public and takes_folder and rest_optional and returns_frame:
            names.append(name)
    return sorted(names)


def _numbers(text: str) -> list[int]:
    return [int(part) for part in text.split(",") if part.strip()]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rebill", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--ids", type=_numbers, help="invoice ids, separated by commas")
    parser.add_argument("--store", help="folder of the snapshot store")
    parser.add_argument("--years", type=_numbers, help="snapshot years, separated by commas")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in ("ids", "store", "years") if getattr(args, name) is not None}
    for name in given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = build_session(args.master)
    result = job(spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
