"""Run one job from the command line and write its result.

    python -m clientele.cli plans.rfm.rfm_segmentation --tables /data/estate --output /data/out/rfm
    python -m clientele.cli --list

A job is any function of the library that takes a session and a tables folder.
The result is written as Parquet (or CSV with ``--csv``); ``--show`` prints
the first rows instead of writing.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

import clientele
from clientele.session import build_session


def find_jobs() -> dict[str, Callable]:
    """Every public function of (spark, tables_dir), by its dotted name inside the package."""
    found = {}
    for module in pkgutil.walk_packages(clientele.__path__, "clientele."):
        loaded = importlib.import_module(module.name)
        for name, job in inspect.getmembers(loaded, inspect.isfunction):
            if job.__module__ == module.name and not name.startswith("_"):
                taken = list(inspect.signature(job).parameters.values())
                if [p.name for p in taken[:2]] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in taken[2:]) \
                        and str(inspect.signature(job).return_annotation) == "DataFrame":
                    found[f"{module.name.removeprefix('clientele.')}.{name}"] = job
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clientele")
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("--tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = find_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    spark = build_session(f"clientele-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.output:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.output) if args.csv else writer.parquet(args.output))
    else:
        parser.error("give --output or --show")
    spark.stop()


if __name__ == "__main__":
    main()
