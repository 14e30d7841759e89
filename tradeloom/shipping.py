"""Distribute this package to executors so Python workers can import it even if it is not installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tradeloom.folders import Folder
from tradeloom.workspace import new_workspace_path

_PACKAGE = Path(__file__).parent
_ARCHIVE = "tradeloom-library.zip"
_shipped_contexts = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package sources and distribute them to all executors, once per application.

    This is a no-op when running from an archive submitted to Spark, since the executors already have it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, new_workspace_path(spark, "library"))
        folder.publish(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")
        _shipped_contexts.add(spark.sparkContext)
