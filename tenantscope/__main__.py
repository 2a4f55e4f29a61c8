"""Run one analysis over a portfolio folder and publish its result.

    spark-submit --py-files tenantscope.zip tenantscope/__main__.py JOB DATA_DIR OUTPUT_DIR [--format parquet]
    python -m tenantscope JOB DATA_DIR OUTPUT_DIR
    python -m tenantscope JOB DATA_DIR OUTPUT_DIR --as-of 2025-06-30 --option city=Arlington
    python -m tenantscope --list

``DATA_DIR`` is a folder of Parquet tables, ``csv:FOLDER`` for CSV files or
``catalog:NAMESPACE`` for catalog tables.  ``--as-of`` and ``--option`` set parameters of
the analysis; values that read as numbers are passed as such.

(``tenantscope.zip`` is the ``tenantscope`` package folder zipped, which ships
the library to the executors.)

The result of ``JOB`` (any function of ``tenantscope.jobs``) is written whole to
``OUTPUT_DIR/JOB`` and swapped into place, so dashboards reading that folder
never see a half-written result.  On a cluster, spark-submit supplies the
master and resources; ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tenantscope import jobs


def available_jobs() -> dict:
    """Public functions of ``tenantscope.jobs`` taking (spark, data_dir)."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) [:2] == ["spark", "data_dir"]}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tenantscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="analysis to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the portfolio tables")
    parser.add_argument("output_dir", nargs="?", help="folder to publish the result under")
    parser.add_argument("--as-of", help="analysis date, YYYY-MM-DD, for analyses that depend on one")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="another parameter of the analysis")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("JOB, DATA_DIR and OUTPUT_DIR are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    from tenantscope.session import build_session
    from tenantscope.sources.datasets import publish

    spark = build_session(f"tenantscope-{args.job}")
    options = {"header": "true"} if args.format == "csv" else None
    parameters = {name: _value(text) for name, _, text in (option.partition("=") for option in args.option)}
    if args.as_of:
        parameters["as_of"] = args.as_of
    target = publish(known[args.job](spark, args.data_dir, **parameters), args.output_dir, args.job, args.format,
                     options=options)
    print(target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
