"""Where jobs may write: a fresh folder under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    On a cluster it must be set, since executors and the driver have to see the same files.
    A local-mode session without one gets a private folder, which is only safe there.
    """
    conf = spark.sparkContext.getConf()
    path = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="offsetvault-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder for one run's output, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application.

    Functions that run inside tasks (Arrow batch hashing and decoding, the key hash) refer to
    this package's modules, so executors must be able to import it even when the package is
    not installed there: a zip of it is added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import shutil

    import offsetvault

    root = os.path.dirname(os.path.dirname(os.path.abspath(offsetvault.__file__)))
    staging = tempfile.mkdtemp(prefix="offsetvault-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "offsetvault"), "zip", root_dir=root, base_dir="offsetvault")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
