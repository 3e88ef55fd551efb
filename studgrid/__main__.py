"""Run one job over an extract folder and write its result as Parquet.

    python -m studgrid <job> <extract folder> <output folder> [--master local[8]]

``<job>`` is a function name in :mod:`studgrid.runs` (for example
``category_color_report`` or ``build_mart``).  The output folder must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from studgrid import runs
from studgrid.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(runs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == runs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m studgrid", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("extracts", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(app=f"studgrid-{args.job}", master=args.master)
    getattr(runs, args.job)(spark, args.extracts).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
