"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bankmart.errors import BankmartError
from bankmart.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise BankmartError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="bankmart-")).as_uri()
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_observed(
    rows: DataFrame, path: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write ``rows`` to a new directory and return the stored DataFrame and the metrics observed during the write."""
    observation = Observation()
    stored = _write_and_read_back(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return stored, observation.get


class ScratchFolder:
    """A new, uniquely named scratch directory. These are the only directories the library deletes.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    A ``durable`` directory outlives the application unless ``remove`` is called.
    """

    def __init__(
        self, spark: SparkSession, parent: str | None = None, durable: bool = False
    ):
        self.spark = spark
        self.path = f"{parent or _scope.get() or get_checkpoint_dir(spark)}/bankmart-{uuid.uuid4().hex}"
        self._filesystem, self._location = files.resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        if not durable and (parent or not _scope.get()):
            self._filesystem.deleteOnExit(self._location)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory and return a DataFrame backed by the written files."""
        return _write_and_read_back(rows, self._new_path())

    def store_observed(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also return metrics observed during the write, without an extra pass."""
        return write_observed(rows, self._new_path(), **metrics)

    def _new_path(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage for reuse until the application or the enclosing ``scratch_scope`` ends."""
    return ScratchFolder(rows.sparkSession).store(rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running applications."""
    with ScratchFolder(spark) as folder:
        token = _scope.set(folder.path)
        try:
            yield folder
        finally:
            _scope.reset(token)
