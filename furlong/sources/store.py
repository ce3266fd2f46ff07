"""Versioned dataset storage.

Each version of a dataset is a Parquet folder plus a one-row JSON manifest
(name, tag, column names and types, source version, extra fields).  The
manifest is written after the data, so a version without a manifest is
incomplete and invisible: readers list versions by their manifests, and a
rerun with the same tag overwrites the incomplete data and then writes the
manifest.  A version that already has a manifest is never rewritten, so
reruns with the same tag neither double nor change it.  Only Spark's own
readers and writers are used, so the store works on any file system Spark can
write to.
"""

from __future__ import annotations

import hashlib
import json
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from furlong.session import workspace


def _code_version() -> str:
    """A digest of this package's source, so stored results of other code are never reused."""
    import furlong
    root = os.path.dirname(os.path.abspath(furlong.__file__))
    h = hashlib.md5(furlong.__version__.encode("utf-8"))
    for base, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(base, name), "rb") as fh:
                    h.update(name.encode("utf-8"))
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


def stable_tag(*parts, prefix: str = "v_") -> str:
    """A tag derived from the inputs of a job and the code version, so a rerun finds its own version."""
    digest = hashlib.md5("|".join([CODE_VERSION] + [str(p) for p in parts]).encode("utf-8")).hexdigest()
    return prefix + digest[:8]


def dataset_path(spark: SparkSession, name: str, tag: str, kind: str = "datasets") -> str:
    return f"{workspace(spark)}/{kind}/{name}/{tag}"


def schema_map(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    try:
        row = spark.read.json(f"{path}/manifest").first()
    except AnalysisException:
        return None
    return None if row is None else json.loads(row["manifest"])


def write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    spark.createDataFrame([(json.dumps(manifest, default=str),)], "manifest string") \
        .coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def write_version(df: DataFrame, name: str, tag: str, kind: str = "datasets",
                  partition_by: list[str] | None = None, extra: dict | None = None) -> dict:
    """Store ``df`` as version ``tag`` of ``name`` unless that version is complete.

    Returns the manifest.  The data is written first, the manifest last.
    """
    spark = df.sparkSession
    path = dataset_path(spark, name, tag, kind)
    existing = read_manifest(spark, path)
    if existing is not None:
        return existing
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/data")
    manifest = {"name": name, "tag": tag, "path": path, "columns": schema_map(df),
                "created_at": time.time(), **(extra or {})}
    write_manifest(spark, path, manifest)
    return manifest


def list_versions(spark: SparkSession, name: str, kind: str = "datasets") -> list[dict]:
    """Complete versions of ``name``, oldest first."""
    try:
        rows = spark.read.json(f"{workspace(spark)}/{kind}/{name}/*/manifest").collect()
    except AnalysisException:
        return []
    out = [json.loads(r["manifest"]) for r in rows]
    return sorted(out, key=lambda m: m.get("created_at", 0))


def read_version(spark: SparkSession, name: str, tag: str | None = None,
                 kind: str = "datasets") -> DataFrame:
    """Read version ``tag`` of ``name``, or the newest complete one."""
    if tag is None:
        versions = list_versions(spark, name, kind)
        if not versions:
            raise FileNotFoundError(f"no stored version of {name!r}")
        tag = versions[-1]["tag"]
    path = dataset_path(spark, name, tag, kind)
    if read_manifest(spark, path) is None:
        raise FileNotFoundError(f"version {tag!r} of {name!r} is not complete")
    return spark.read.parquet(f"{path}/data")
