"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
planner an accurate size for choosing join strategies. Each application gets its own directory,
which is deleted on exit. Tables written inside a ``scratch_scope`` are deleted when the scope exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymill.filesystem import HadoopDirectory

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Scope:
    """Handle to an active ``scratch_scope``."""

    _enclosing_folder: str

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` in the parent scope so that it outlives this one."""
        return _write(df, _new_path(self._enclosing_folder, label))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to the scratch directory and return a DataFrame that reads it back."""
    return _write(df, scratch_path(df.sparkSession, label))


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up with the current scope."""
    return _new_path(_current_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scope]:
    """Write this thread's scratch tables to a new directory, and delete it on exit."""
    parent_dir = _current_folder(spark)
    path = _new_path(parent_dir, "scope")
    with HadoopDirectory(spark, path).temporary():
        token = _scope_folder.set(path)
        try:
            yield Scope(parent_dir)
        finally:
            _scope_folder.reset(token)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_path(parent_dir: str, label: str) -> str:
    return f"{parent_dir}/{label}-{uuid4().hex}"


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        path = f"{root}/tallymill-{uuid4().hex}"
        HadoopDirectory(spark, path).create_until_exit()
        _application_folders[key] = path
    return _application_folders[key]
