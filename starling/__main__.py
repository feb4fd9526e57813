"""Run one job from the command line, for example under ``spark-submit``.

    python -m starling plans.text.clean_text s3a://bucket/reviews --out s3a://bucket/out/cleaned
    python -m starling plans.scoring.accuracy_by_model /data/reviews --show 20
    python -m starling plans.features.hashing_tf /data/reviews --param num_features=4096 --out /data/tf

The job is named by its module under ``starling`` and its function; it is
called as ``job(spark, tables_dir, **params)``. The session is the one the
launcher configured (master, memory, ``spark.checkpoint.dir``). With ``--out``
the result is written as Parquet, as a new run folder under that path (the
newest complete run is the current table; nothing is deleted); otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starling.sources.parquet import publish


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    return text


def resolve(name: str):
    """The job function ``starling.<module>.<function>`` for ``<module>.<function>``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as module.function, for example plans.text.clean_text; got {name!r}")
    return getattr(importlib.import_module(f"starling.{module}"), function)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starling", description="Run one starling job.")
    parser.add_argument("job", help="module.function under starling, such as plans.text.clean_text")
    parser.add_argument("tables_dir", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="write the result as a new run folder under this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="keyword argument for the job; repeatable")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starling").setLevel(logging.INFO)  # jobs log their figures, such as accuracy
    spark = SparkSession.builder.appName(f"starling {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        print(publish(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
