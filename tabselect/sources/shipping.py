"""Make this library importable in the Python workers of a cluster on which it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from tabselect.sources import files
from tabselect.sources.scratch import get_shared_folder

_PACKAGE = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application.

    Does nothing if the library is running from an archive, as ``--py-files`` has already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        path = (
            files.unique_path(
                files.ManagedFolder(spark, get_shared_folder(spark), "library").path,
                "tabselect",
            )
            + ".zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(app_id)
