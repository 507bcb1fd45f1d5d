"""Outputs that are replaced in one step.

Every run writes into a folder of its own below the output's path and then adds one small marker file that makes it current.
A run that stops early leaves no marker, so readers keep the last whole version, and those who read while a newer version is
written are not disturbed. Nothing is deleted: drop old versions when no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and the path as that system's own object."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _markers(spark: SparkSession, path: str) -> list[str]:
    """Names of the markers, oldest first: a number that counts up, a dot and the run's folder."""
    system, folder = _file_system(spark, f"{path.rstrip('/')}/current")
    return sorted(status.getPath().getName() for status in system.listStatus(folder)) if system.exists(folder) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest whole version of the output at `path`, or None if there is none."""
    markers = _markers(spark, path)
    return f"{path.rstrip('/')}/{markers[-1].split('.')[1]}" if markers else None


def all_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all whole versions of the output at `path`, oldest first, for outputs whose versions add up."""
    return [f"{path.rstrip('/')}/{marker.split('.')[1]}" for marker in _markers(spark, path)]


def add_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let `write` fill a new folder, then make that folder the current version; returns it."""
    run = f"version-{uuid.uuid4().hex}"
    folder = f"{path.rstrip('/')}/{run}"
    write(folder)
    markers = _markers(spark, path)
    number = int(markers[-1].split(".")[0]) + 1 if markers else 1
    system, marker = _file_system(spark, f"{path.rstrip('/')}/current/{number:012d}.{run}")
    if not system.createNewFile(marker):
        raise FileExistsError(f"could not make {folder} current")
    return folder
