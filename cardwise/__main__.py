"""Run one job from the command line (or through ``spark-submit``).

    python -m cardwise state_type_totals /data/extracts state=TX --show 20
    python -m cardwise monthly_statements_table /data/extracts --output /data/out/statements

A job is any function of ``(spark, folder, ...)`` in ``cardwise.plans.jobs``,
``cardwise.plans.warehouse``, ``cardwise.plans.models`` or
``cardwise.streaming.jobs``; ``key=value`` arguments become its keyword
parameters (integers and decimals are converted).  The result is either
shown or written as Parquet; a path that already exists is refused.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from decimal import Decimal, InvalidOperation

MODULES = ["cardwise.plans.jobs", "cardwise.plans.warehouse", "cardwise.plans.models", "cardwise.streaming.jobs"]


def find_job(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module_name:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    raise SystemExit(f"no job named {name!r} in {', '.join(MODULES)}")


def parse_value(text: str):
    if text.lstrip("-").isdigit():
        return int(text)
    try:
        return Decimal(text) if "." in text else text
    except InvalidOperation:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardwise", description="Run one cardwise job.")
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the extracts (bank_branches.parquet, ...)")
    parser.add_argument("params", nargs="*", help="key=value parameters of the job")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)

    kwargs = {}
    for item in args.params:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"parameters are key=value, got {item!r}")
        kwargs[key] = parse_value(value)

    from cardwise.session import build_session
    spark = build_session(args.master) if args.master else build_session_from_submit()
    result = find_job(args.job)(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def build_session_from_submit():
    """The session of ``spark-submit`` (its master and settings), with this package's defaults added."""
    from pyspark.sql import SparkSession

    from cardwise.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName("cardwise")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
