"""Spark session settings and the shared working folder.

Jobs that store dataset versions, fitted state, models or checkpoints write
under one shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or ``spark.furlong.workspace`` when a separate
location is wanted); it must be visible to every executor.  Only a local-mode
session without either setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.furlong.workspace"


def build_session(master: str = "local[*]", app_name: str = "furlong",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is UTC so timestamps convert to epoch
    microseconds without a local offset; ``javaCharsets`` lets the CSV reader
    accept the CP932 character set used by Japanese uploads.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.javaCharsets", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on, applied to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def workspace(spark: SparkSession) -> str:
    """The shared folder for stored versions, state, models and checkpoints.

    Read from the session (``spark.furlong.workspace``, else a ``furlong``
    folder under ``spark.checkpoint.dir``), so reruns find what earlier runs
    stored.  Set only when unset and the session is local, as in tests.
    """
    sc = spark.sparkContext
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if explicit:
        root = explicit.rstrip("/")
    elif configured:
        root = configured.rstrip("/") + "/furlong"
    elif sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0] + "/furlong"
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.furlong.workspace) to a folder "
                "that every executor can reach")
        base = tempfile.mkdtemp(prefix="furlong-")
        sc.setCheckpointDir(os.path.join(base, "checkpoints"))
        root = os.path.join(base, "furlong")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured or root + "/_checkpoints")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    workspace(spark)
    return spark.sparkContext.getCheckpointDir()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Jobs that run Python inside tasks (pandas UDFs, ``applyInPandas``) need the
    package on every executor; it is zipped and added with ``addPyFile``, as
    ``--py-files`` would.
    """
    import zipfile

    import furlong

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(furlong.__file__))
    parent = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="furlong-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
