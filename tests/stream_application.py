"""Run all streaming jobs once in an application of their own, as a restarted service would.

Arguments: input folder, checkpoint folder, output folder, run date.
"""

import sys

from pyspark.sql import SparkSession

from clickcredit.config import AttributionConfig
from clickcredit.streaming import jobs

JOBS = [
    jobs.stream_landing_touches,
    jobs.stream_session_counts,
    jobs.stream_reconciled_orders,
    jobs.stream_last_touch,
    jobs.stream_attribution_report,
    jobs.stream_report_watermarked,
]


def main(data: str, checkpoints: str, out: str, as_of: str) -> None:
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.warehouse.dir", f"{checkpoints}/warehouse")
        .getOrCreate()
    )
    for job in JOBS:
        job(spark, data, as_of, AttributionConfig(files_per_batch=1)).write.mode("overwrite").parquet(f"{out}/{job.__name__}")
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
