"""Spark session settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every session needs to handle data skew. They do not affect query results.
SKEW_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that share a key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Parquet v2 delta-encodes sorted IDs, which makes tables of keys and amounts much smaller.
COMPACT_PARQUET = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

# Applied only to sessions created by this library.
NEW_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let stages with identical generated code, such as successive batches, reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # HotSpot optimizes long methods poorly or not at all, so wide cleaning stages run faster as smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    # Loading ICU case mappings takes seconds per JVM, and Java lowercases text the same way.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in UTC. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**NEW_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `SKEW_DEFAULTS` to a session without overriding explicitly set values.

    In local mode, also default the shuffle partition count to twice the default parallelism.
    """
    local_defaults = (
        {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for name, value in (SKEW_DEFAULTS | local_defaults).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def broadcasts_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join thresholds at `size` bytes, preserving any lower threshold."""
    capped_thresholds = {}
    for name in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ):
        threshold = spark.conf.get(name, None) or spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
        capped_thresholds[name] = str(
            min(size, int(number) * 1024 ** " kmgtp".index(unit))
        )
    with configured(spark, capped_thresholds):
        yield


@contextmanager
def compact_parquet(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `COMPACT_PARQUET` without overriding explicitly set values."""
    missing_settings = {
        name: value
        for name, value in COMPACT_PARQUET.items()
        if spark.conf.get(name, None) is None
    }
    with configured(spark, missing_settings):
        yield


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
