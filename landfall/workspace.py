"""Working directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import ConfigError
from landfall.session import defaults, is_local
from landfall.storage import HadoopStore

SaveFn = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its output is materialized. Split skewed join
# keys across tasks, even if that adds a shuffle for the next operator.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory under the shared root, deleted when the context exits."""
    root = get_shared_root(spark)
    return HadoopStore(spark, root).scratch_folder(root)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The data survives executor loss until the run ends."""
    path = new_workspace_path(df.sparkSession, "step")
    materialized_df = _store(df, path)
    HadoopStore(df.sparkSession, path).remove_at_exit(path)
    return materialized_df


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materializes intermediate results, which are deleted when the context exits."""
    with scratch_folder(spark) as temp_dir, defaults(spark, _STEP_SETTINGS):
        yield lambda df: _store(df, f"{temp_dir}/{uuid.uuid4().hex[:16]}")


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
