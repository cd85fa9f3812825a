"""Run one job and write its result as Parquet.

    python -m lodestar plans.daily.moving_averages /data/market /out/moving_averages
    python -m lodestar plans.ticks.minute_bars /data/market /out/minute_bars --master local[8]

The job is named by its module path under ``lodestar`` and function name; it
must take ``(spark, base_dir)``.  Cluster settings (master, memory,
``spark.checkpoint.dir``) come from spark-submit or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import importlib

from lodestar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodestar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under lodestar, e.g. plans.daily.rsi_14")
    parser.add_argument("base_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lodestar.{module_name}"), func_name)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"lodestar {args.job}", master=args.master, extra=extra)
    job(spark, args.base_dir).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
