"""Command-line entry: ``python -m reviewkit JOB INPUT OUTPUT``.

Runs one analysis over the CSV delivery files at INPUT and writes its result
to the folder OUTPUT (replacing it).  Usable with ``spark-submit`` too.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewkit.plans.jobs import CLI_JOBS, run_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewkit", description=__doc__)
    parser.add_argument("job", choices=sorted(CLI_JOBS))
    parser.add_argument("input", help="CSV delivery file or folder")
    parser.add_argument("output", help="result folder (overwritten)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewkit-{args.job}").getOrCreate()
    run_job(spark, args.job, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
