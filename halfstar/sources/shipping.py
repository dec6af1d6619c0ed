"""Distribute this package so that Python workers on the executors can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import halfstar
from halfstar.sources import folders
from halfstar.sources.scratch import create_app_scratch_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(halfstar.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = create_app_scratch_dir(spark)
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    folders.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)
