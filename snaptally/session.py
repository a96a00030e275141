"""The shared folder for checkpoints and written tables.

Lineage is cut with ``DataFrame.checkpoint`` and jobs write their tables
under the folder the cluster names in ``spark.checkpoint.dir``, so what is
written survives the loss of any executor.  Only a local session without
that setting gets a fresh private folder, as in tests and one-machine runs.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if the session is local."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints "
                           "and written tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="snaptally-"))
    return sc.getCheckpointDir()


def stable_root(spark: SparkSession) -> str:
    """A folder that outlives the session, for state a later run resumes from.

    ``spark.checkpoint.dir`` as configured (Spark adds a per-context
    subfolder for its own checkpoints); a local session without the setting
    falls back to its private checkpoint folder.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def source_key(base: str) -> str:
    """A name for a source folder that does not depend on the working directory."""
    full = base if re.match(r"\w+:/", base) else os.path.abspath(base)
    return hashlib.sha256(full.rstrip("/").encode()).hexdigest()[:16]


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once per application.

    Jobs whose tasks run the package's own Python call this first, so it need
    not be installed on the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="snaptally-package-"), "snaptally.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(package)))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
