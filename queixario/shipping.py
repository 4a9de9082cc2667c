"""Makes this package importable in the Python workers of a cluster that does not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from queixario import __version__
from queixario.storage.scratch import generate_scratch_path

_ARCHIVE_NAME = f"queixario-{__version__}.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark has already distributed.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        archive_path = generate_scratch_path(spark, "code") / _ARCHIVE_NAME
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(str(archive_path.absolute()))
