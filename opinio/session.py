"""Where jobs keep their outputs and checkpoints.

Jobs write tables, models and collections under one shared root.  On a
cluster that root is the folder named by ``spark.checkpoint.dir``, which must
be visible to every executor.  When the setting is missing and the session
runs in local mode (tests, a laptop) a private temporary folder is taken
and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        sc = spark.sparkContext
        if sc.getCheckpointDir():
            root = sc.getCheckpointDir()
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="opinio-")
        else:
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder that all executors share"
            )
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_CODE_VERSION: str | None = None


def code_version() -> str:
    """A digest of this package's source files.

    Outputs, cached models and stream checkpoints live below it, so a
    changed package never resumes state or reuses tables that older code
    wrote with a different layout.
    """
    global _CODE_VERSION
    if _CODE_VERSION is None:
        import hashlib
        import os

        digest = hashlib.sha1()
        package_dir = os.path.dirname(os.path.abspath(__file__))
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    digest.update(os.path.relpath(os.path.join(folder, name), package_dir).encode())
                    with open(os.path.join(folder, name), "rb") as source:
                        digest.update(source.read())
        _CODE_VERSION = digest.hexdigest()[:12]
    return _CODE_VERSION


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root, for this version of the package."""
    return "/".join([work_root(spark), "opinio", code_version(), *parts])


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, a write deletes its shuffle files as soon as it is done.

    Otherwise they stay until the driver collects garbage, so the steps of a
    long job add up on disk.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs with Python state functions need the package on executors.  When it
    is not installed there, a zip of it is added with ``addPyFile``, the
    programmatic form of ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_opinio_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="opinio-pyfiles-"), "opinio.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._opinio_shipped = True
