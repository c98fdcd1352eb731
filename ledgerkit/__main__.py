"""Run one job from the command line and write its result as parquet.

    python -m ledgerkit close.month_close_run /data/ledger /out/report --on_date 2018-03-01

The job is ``<module>.<function>`` under ``ledgerkit.jobs``; extra
``--name value`` pairs are passed to it as keyword arguments.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from ledgerkit.operators.sizing import RECOMMENDED_CONF
from ledgerkit.session import scratch


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerkit")
    parser.add_argument("job", help="module.function under ledgerkit.jobs, e.g. close.month_close_run")
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    args, extra = parser.parse_known_args(argv)
    kwargs = dict(zip([k.lstrip("-") for k in extra[0::2]], extra[1::2]))
    module, function = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"ledgerkit.jobs.{module}"), function)
    builder = SparkSession.builder.appName(f"ledgerkit {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    with scratch(spark):
        job(spark, args.source_dir, **kwargs).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
