"""A Spark session configured for the warehouse jobs.

On a cluster the session comes from the platform; only settings that are unset
are filled in.  ``spark.checkpoint.dir`` and the warehouse root are read from
the session and never replaced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and shuffle sizes
# at run time and splits skewed join partitions.  The wide typing projections of
# the silver load generate methods larger than the 8 KB the JVM will JIT-compile;
# capping generated methods there keeps them compiled instead of interpreted.
RECOMMENDED_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizeNullAwareAntiJoin": "true",
}


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    chosen = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in chosen:
            spark.conf.set(key, value)
    return spark


def local_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    app_name: str = "tidewater",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()
