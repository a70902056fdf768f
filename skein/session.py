"""Making the package importable on executors.

Operators that run Python inside tasks (pandas UDFs) need ``skein`` on the
executors' Python path.  Clusters usually ship it with ``--py-files``;
:func:`ensure_importable` also zips the installed package once per Spark
context into the shared checkpoint folder and adds it with ``addPyFile``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Add a zip of this package to the context's Python files, once per context.

    The zip is written under the session's checkpoint folder when that is a
    mounted path (``/...`` or ``file:``), which every node sees, or in a
    temporary folder in local mode.  On a cluster without such a folder
    nothing is written: ship the package with ``--py-files`` instead.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped:
        return
    with _lock:
        if key in _shipped:
            return
        root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        base = None
        if root and root.startswith(("/", "file:")):
            base = root.replace("file://", "", 1).replace("file:", "", 1)
            os.makedirs(base, exist_ok=True)
        if base or sc.master.startswith("local"):
            # In local mode the workers run on this machine, so a temporary folder serves.
            package_dir = os.path.dirname(os.path.abspath(__file__))
            target = tempfile.mkdtemp(prefix="skein-py-", dir=base)
            archive = shutil.make_archive(
                os.path.join(target, "skein"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
            )
            sc.addPyFile(archive)
        _shipped.add(key)
