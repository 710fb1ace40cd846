"""Command line: list the jobs, or run one and store or show its result.

    python -m tallyho list
    python -m tallyho run customer_spend /data/tables --out /data/reports/customer_spend
    python -m tallyho run plan_snapshot /data/tables --show 20

Jobs are the ``run_<name>`` functions of the ``tallyho.plans`` and
``tallyho.streaming`` modules; each reads ``<tables>/<table>.parquet``. Use
``spark-submit -m``-style launching on a cluster, or plain ``python`` locally.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tallyho.plans
import tallyho.streaming


def _is_job(fn) -> bool:
    """A job takes (spark, tables_dir) first; helpers with other signatures are skipped."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "tables_dir"]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` job of the plans and streaming modules, by name."""
    found = {}
    for package in (tallyho.plans, tallyho.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                fn = getattr(module, attr)
                if attr.startswith("run_") and _is_job(fn) and fn.__module__ == module.__name__:
                    found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def describe(name: str, job: Callable) -> str:
    """First docstring line of the analysis behind a job (or of the job itself)."""
    module = importlib.import_module(job.__module__)
    target = getattr(module, name, None)
    doc = inspect.getdoc(target) if inspect.isfunction(target) else None
    doc = doc or inspect.getdoc(job) or ""
    return doc.split("\n\n")[0].replace("\n", " ")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyho")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet sources")
    run.add_argument("--out", help="store the result as Parquet here (replacing an earlier copy)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:34s} {fn.__module__.rsplit('.', 1)[-1]:14s} {describe(name, fn)}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tallyho list'")
    from tallyho.session import get_session

    spark = get_session(app_name=f"tallyho-{args.job}")
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
