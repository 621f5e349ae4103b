"""Checkpointing for intermediate results, so they are computed once and survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.shelfmark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Staged:
    """A checkpointed table together with a measured upper bound on its size in bytes."""

    frame: DataFrame
    size: int

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_limit(self.frame.sparkSession)

    def select(self, *columns: str) -> "Staged":
        """Select or rename columns; the size bound still holds."""
        return Staged(self.frame.selectExpr(*columns), self.size)

    def where(self, condition: str) -> "Staged":
        """Filter rows; the size bound still holds."""
        return Staged(self.frame.where(condition), self.size)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the session's shared checkpoint directory."""
    _configure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> Staged:
    """Checkpoint ``df`` and measure its size in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, _total_bytes(df.schema)))
    return Staged(checkpointed, observation.get["size"])


def measure(df: DataFrame) -> Staged:
    """Measure the size of a table that is already materialized and so needs no checkpoint."""
    return Staged(df, df.select(_total_bytes(df.schema)).first()["size"])


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return f"{_configure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _configure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory from the session config and return it.

    The directory may be unset only in local mode, which falls back to a temporary one.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfmark-")
    if current_dir is None or urlsplit(checkpoint_dir).path not in current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _total_bytes(schema: StructType) -> Column:
    size_terms = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, StringType | BinaryType):
            size_terms.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, IntegralType
        ):
            size_terms.append(
                f"{_BYTES_PER_FIELD}L * coalesce(array_size({quoted_name}), 0)"
            )
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_terms.append(f"4 * coalesce(octet_length(string({quoted_name})), 0)")
    return expr(f"coalesce(sum({' + '.join(size_terms)}), 0) AS size")
