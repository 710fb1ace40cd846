"""A SparkSession configured the way these jobs expect.

On a cluster, use the session the platform provides and only make sure the
settings below hold; ``get_session`` is a convenience for local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Time zone: timestamps are zone-free
# (TIMESTAMP_NTZ), but UTC keeps any LTZ conversion a no-op.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str = "local[*]", app_name: str = "tallyho",
                shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(JOB_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
