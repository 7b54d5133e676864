"""Spark session helpers: codegen tuning for wide rows, session cloning and local mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
_LARGEST_COMPILED_METHOD_BYTES = 8_000


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Keep generated methods small enough to JIT-compile, unless the session already sets a limit.

    The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that when
    scanning 41 string columns. Splitting the scan makes it about 4x as fast, with the same results.
    """
    if spark.conf.get(_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(_METHOD_LIMIT_CONF, _LARGEST_COMPILED_METHOD_BYTES)
    return spark


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the configuration of `spark` and case-sensitive column names."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {"spark.sql.caseSensitive": "true"}
    ).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, int]
) -> SparkSession:
    """Clone `spark` and apply `conf_overrides`, leaving the original session unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in conf_overrides.items():
        session.conf.set(name, value)
    return session


def local_session(
    cores: int, *, memory: str = "4g", app_name: str = "weighbridge"
) -> SparkSession:
    """Start a local session with one task slot and one shuffle partition per core.

    In local mode, building and compiling queries takes as long as running them, so the session
    caches generated code and does not capture the Python call site of each expression.
    """
    return tune_for_wide_rows(
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", 2_000)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
