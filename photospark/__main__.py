"""Run one photospark job over a data-set folder and write its result as Parquet.

    python -m photospark JOB DATA_DIR OUTPUT [--master local[8]] [--partitions 8]
    python -m photospark --list

JOB is any job of ``photospark.plans`` or ``photospark.streaming`` that takes
``(spark, data_dir)``, for example ``redshift_distribution``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["photospark.plans.catalog", "photospark.plans.logs", "photospark.plans.pdfs",
           "photospark.plans.sample", "photospark.plans.estimation", "photospark.plans.models",
           "photospark.plans.runs", "photospark.streaming.tasks", "photospark.streaming.histogram",
           "photospark.streaming.catalog", "photospark.streaming.pool"]


def jobs() -> dict:
    """Public functions whose first two parameters are ``spark`` and ``data_dir``."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(attr, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="photospark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None)
    parser.add_argument("--partitions", type=int, default=None)
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in table or not (args.data_dir and args.output):
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT (see --list)")
    from photospark.session import build_session
    spark = build_session(args.master, app_name=f"photospark-{args.job}",
                          shuffle_partitions=args.partitions)
    table[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
