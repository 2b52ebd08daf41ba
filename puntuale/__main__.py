"""Run one named query and store its result as Parquet.

Usage::

    python -m puntuale QUERY ROOT OUTPUT [--mart STORED_MART] [--master local[8]]
    spark-submit --py-files puntuale.zip puntuale/__main__.py QUERY ROOT OUTPUT

``ROOT`` holds the input tables as ``{name}.parquet``; ``OUTPUT`` is replaced.
Reports take ``--mart`` to read a stored mart instead of computing it from the
trip updates.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from puntuale import jobs
from puntuale.session import build_session


def available_queries() -> dict[str, object]:
    """Public job functions of :mod:`puntuale.jobs` taking ``(spark, root)``, reports also ``mart``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters) in (["spark", "root"], ["spark", "root", "mart"]) and signature.return_annotation in ("DataFrame", DataFrame):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(prog="puntuale", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--mart", default=None, help="folder of a stored mart that a report reads")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    query = queries[args.query]
    if args.mart and "mart" not in inspect.signature(query).parameters:
        parser.error(f"{args.query} does not read a stored mart")
    options = {"mart": args.mart} if args.mart else {}
    spark = build_session(args.master)
    query(spark, args.root, **options).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
