"""Makes this package importable in Python workers, for the few steps that run Python in tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from weighbridge.storage import scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}_source.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors through shared storage, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(file.endswith(_ARCHIVE) for file in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
        for module in sorted(_PACKAGE.rglob("*.py")):
            zip_file.write(module, module.relative_to(_PACKAGE.parent))
    archive = scratch_folder(spark, "source") / _ARCHIVE
    archive.write_bytes(buffer.getvalue())
    sc.addPyFile(archive.qualified_path())
