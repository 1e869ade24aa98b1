"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import Folder

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for the tables of a job with no explicit target."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the ``with`` block on exit, so that long-running streams do not accumulate it."""
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.temporary("step") as name:
        token = _step_folder.set(checkpoint_dir / name)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table scoped to the enclosing :func:`scratch_step` or the application.

    Unlike caching, this truncates the lineage, survives executor loss, supports column pruning
    and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    step_dir = _step_folder.get()
    path = (
        f"{step_dir}/{prefix}-{uuid4().hex}"
        if step_dir
        else Folder(spark, get_checkpoint_dir(spark)).make_temporary(prefix)
    )
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
