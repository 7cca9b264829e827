"""Run the batch curation job: ``python -m reelstats`` (or spark-submit of this file).

Takes no arguments: the input folder comes from the Spark setting
``spark.reelstats.tables`` (or the ``REELSTATS_TABLES`` environment variable),
the output folder from ``spark.reelstats.curated`` (or ``REELSTATS_CURATED``),
defaulting to the job's folder under the shared checkpoint folder.  Each run
is published under ``<output>/runs``; the path of the run is printed.
"""

from __future__ import annotations

import os
import sys

from reelstats.plans.curation_job import run_curation
from reelstats.session import build_session, work_path


def main() -> int:
    spark = build_session()
    tables = spark.conf.get("spark.reelstats.tables", None) or os.environ.get("REELSTATS_TABLES")
    if not tables:
        print("set spark.reelstats.tables (or REELSTATS_TABLES) to the input folder",
              file=sys.stderr)
        return 2
    out = (spark.conf.get("spark.reelstats.curated", None) or os.environ.get("REELSTATS_CURATED")
           or work_path(spark, "curated-p0.75", tables))
    print(run_curation(spark, tables, out))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
