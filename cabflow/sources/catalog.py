"""Named input tables under one root folder.

A root holds one entry per table, either ``<name>.parquet`` (a file or a
folder of part files) or a folder ``<name>``. Every job takes the root as an
argument, so the same code runs against a local copy or a cluster path.
"""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def filesystem(path: str) -> tuple[pafs.FileSystem, str, str]:
    """File system, path inside it and the prefix that turns it back into a URI.

    ``s3a://`` and ``s3n://``, Hadoop's names for S3, are understood.
    """
    if "://" not in path:
        return pafs.LocalFileSystem(), os.path.abspath(path), ""
    scheme, rest = path.split("://", 1)
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    fs, inner = pafs.FileSystem.from_uri(f"{arrow_scheme}://{rest}")
    # object stores keep the bucket in the path, others leave the host out of it
    host = rest.split("/", 1)[0] if inner.startswith("/") else ""
    return fs, inner, f"{scheme}://{host}"


def exists(path: str) -> bool:
    fs, inner, _ = filesystem(path)
    return fs.get_file_info(inner).type != pafs.FileType.NotFound


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if exists(candidate):
            return candidate
    raise FileNotFoundError(f"table {name!r} not found under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads a named Parquet table."""
    return spark.read.parquet(table_path(root, name))
