"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedwarden.sources import filesystem

_RUN_FOLDER = f"feedwarden-{uuid.uuid4().hex}"
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only local sessions may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's folder, which is deleted on application exit."""
    run_folder = f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
    filesystem.create_temp_folder(spark, run_folder)
    return f"{_block_folder.get() or run_folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, as streams must after each micro-batch."""
    with filesystem.temporary_folder(
        spark, new_scratch_folder(spark, "block")
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner the actual result
    size for broadcast decisions. Pass ``read_session`` to read the result outside a streaming
    query's private session, where adaptive query execution is disabled.
    """
    location = new_scratch_folder(df.sparkSession, "step")
    df.write.parquet(location)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(location)
