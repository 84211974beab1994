"""Code shipped to Python workers.

Most functions that run inside tasks (Arrow batch functions, data source writers)
are serialised with their defining modules by value, so executors need only
PySpark and NumPy installed, not this package.
"""

from __future__ import annotations

import shutil
import tempfile
import types
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_by_value(*modules: types.ModuleType) -> None:
    for module in modules:
        if module.__name__ not in _SHIPPED:
            cloudpickle.register_pickle_by_value(module)
            _SHIPPED.add(module.__name__)


_PROVIDED: set[str] = set()


def provide_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Task functions that keep state between tasks, such as caches, are imported
    by the workers instead of being serialised by value.
    """
    context = spark.sparkContext
    if context.applicationId not in _PROVIDED:
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix=package.name)}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _PROVIDED.add(context.applicationId)
