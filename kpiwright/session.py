"""Session helpers: a sensible local session and where written tables live."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "kpiwright.warehouse.dir"


def local_session(cores: int = 8, app: str = "kpiwright") -> SparkSession:
    """A local session tuned for small inputs (tests, demos, benchmarks)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream progress.

    Uses ``kpiwright.warehouse.dir`` when set, else a folder under the
    session's ``spark.checkpoint.dir`` (a shared file system on a cluster).
    Only a session on one machine may do without both: it then uses the SQL
    warehouse location.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt and re.match(r"local($|\[)", spark.sparkContext.master):
        ckpt = spark.conf.get("spark.sql.warehouse.dir", None)
    if not ckpt:
        raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder for written tables")
    return ckpt.rstrip("/") + "/kpiwright"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, for plans that use it several times."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per application).

    Operators that run Python per group (the forecast fits) need the package
    on every executor. When it is not installed there, it is zipped and
    shipped with ``addPyFile``, exactly like ``--py-files``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="kpiwright-py-"), "kpiwright.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
