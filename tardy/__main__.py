"""Run one job over a folder of tables from the command line.

    python -m tardy delays.compute_delays /data/timetable --out /data/out/delays
    python -m tardy report.delay_by_weekday /data/timetable --show 20

The job is named as ``<module>.<function>`` of :mod:`tardy.plans`.  With
``--out`` the result is written as Parquet; with ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tardy.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tardy", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function of tardy.plans, e.g. delays.compute_delays")
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tardy.plans.{module_name}"), function_name)
    spark = build_session(master=args.master, cluster=args.cluster)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
