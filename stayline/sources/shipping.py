"""Make this package importable in the executors' Python workers, however it was installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from stayline.sources.files import HadoopFileSystem
from stayline.sources.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per SparkContext.

    Skipped if the package was imported from an archive, as `--py-files` has already distributed it.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs = HadoopFileSystem(spark, get_scratch_root(spark))
    zip_path = f"{fs.folder_until_exit('modules')}/stayline-modules.zip"
    fs.write(zip_path, buffer.getvalue())
    context.addPyFile(zip_path)
    _shipped_contexts.add(context)
