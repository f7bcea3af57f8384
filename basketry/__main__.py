"""Run a batch job from the command line.

    python -m basketry reports   DATA_FOLDER OUT_FOLDER [--format json-array]
    python -m basketry import    DATA_FOLDER OUT_FOLDER
    python -m basketry check     DATA_FOLDER
    python -m basketry export    DATA_FOLDER OUT_FOLDER
    python -m basketry store     DATA_FOLDER OUT_FOLDER
    python -m basketry puts      DATA_FOLDER OUT_FOLDER
    python -m basketry validate  DATA_FOLDER OUT_FOLDER
    python -m basketry dedupe    DATA_FOLDER OUT_FOLDER
    python -m basketry fulfil    DATA_FOLDER OUT_FOLDER
    python -m basketry deliver   JSON_FOLDER OUT_FOLDER   (import JSON arrays into stored tables)

The session is built with :data:`basketry.config.RECOMMENDED_CONF`; pass
cluster settings (master, ``spark.checkpoint.dir`` ...) through
``spark-submit`` or ``--conf key=value``.  The job's summary is printed.
"""

from __future__ import annotations

import argparse

from basketry.config import apply_recommended

JOBS = {
    "reports": "analytics_report_job",
    "import": "collection_import_job",
    "check": "dataset_check_job",
    "export": "json_export_job",
    "store": "session_store_load_job",
    "puts": "session_store_put_job",
    "validate": "transaction_validation_job",
    "dedupe": "dedupe_transactions_job",
    "fulfil": "order_fulfilment_job",
    "deliver": "json_import",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description="Run a basketry batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data", help="folder holding the raw shop tables")
    parser.add_argument("out", nargs="?", help="folder to write under")
    parser.add_argument(
        "--format", choices=["parquet", "json", "json-array"], default="parquet", help="format of the tables (reports only)"
    )
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    if args.job == "deliver" and not args.out:
        parser.error("the imported tables need a folder to write under")
    if args.format != "parquet" and args.job != "reports":
        parser.error("only the reports read other formats than parquet")

    from pyspark.sql import SparkSession

    from basketry.plans import jobs, stored

    builder = apply_recommended(SparkSession.builder.appName(f"basketry-{args.job}"))
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    fn = getattr(stored if args.job == "deliver" else jobs, JOBS[args.job])
    more = {"fmt": args.format} if args.job == "reports" else {}
    result = fn(spark, args.data) if args.job == "check" else fn(spark, args.data, args.out, **more)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
