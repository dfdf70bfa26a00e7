"""Session defaults and the location of stored datasets."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cabflow.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "cabflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Wall-clock timestamps are kept in UTC so that casts between naive and
    zoned timestamps never shift a value; adaptive execution is on so that
    joins against small dimensions become broadcasts at run time and skewed
    shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    On a cluster the folder must be configured (``spark.checkpoint.dir``).
    A local session without one, such as a test run, gets a scratch folder
    of its own, created once per session.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                "no shared folder for stored datasets: set spark.checkpoint.dir "
                f"or {OUTPUT_DIR_KEY} on the session")
        value = tempfile.mkdtemp(prefix="cabflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root under which jobs store their tables and stream checkpoints.

    ``spark.cabflow.output.dir`` wins; otherwise a ``cabflow`` folder inside
    the cluster's shared checkpoint folder is used.
    """
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/cabflow"


def source_tag(tables_root: str) -> str:
    """Stable folder name for datasets derived from one input folder."""
    norm = tables_root.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    base = os.path.basename(norm) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def dataset_path(spark: SparkSession, tables_root: str, name: str) -> str:
    """Where the dataset ``name`` derived from ``tables_root`` is stored.

    The folder depends only on the input folder and the dataset name, so a
    re-run overwrites the same partitions instead of adding rows.
    """
    return f"{output_root(spark)}/{source_tag(tables_root)}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the session's Python workers.

    Jobs that run Python on executors (footer checks, keyed state, the
    t-distribution) need the package there. When it is not installed on the
    cluster, a zip of it is added to the session once with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cabflow_shipped", False):
        return
    import zipfile

    import cabflow
    pkg_dir = os.path.dirname(os.path.abspath(cabflow.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cabflow-pyfiles-"), "cabflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._cabflow_shipped = True
