"""Where jobs keep their tables.

Every written table lives under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder unless the
caller passes one explicitly.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """True when the whole application runs in this one process (``local[...]``)."""
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting first and then the context's checkpoint folder. An
    unset folder is an error: a job never falls back to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """In local mode, make this package importable by the Python workers (once per
    application), whatever folder the application was started from. On a
    cluster, ship it with ``--py-files`` instead."""
    if not is_local(spark):
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    fd, path = tempfile.mkstemp(prefix="tickermood-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as zf:
        for base, _, files in os.walk(here):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark), "tickermood", job, run_id or uuid.uuid4().hex)


def table_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The lasting folder of ``job``'s tables for the input in ``tables_dir``: every
    run replaces what the last one wrote there."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return posixpath.join(shared_root(spark), "tickermood", job, key)


def join(*parts: str) -> str:
    return posixpath.join(*parts)
