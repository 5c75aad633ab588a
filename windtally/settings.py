"""Job settings shared by batch and streaming jobs, and session-level helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Window size and retention of the statistics store, in milliseconds (five minutes).
DEFAULT_RETENTION_MS = 300_000


@dataclass(frozen=True)
class StatsSettings:
    """Window length W and retention R of the statistics store.

    One millisecond setting feeds both by default, so only the newest window is live. Retention
    must be a whole multiple of the window.
    """

    window_ms: int = DEFAULT_RETENTION_MS
    retention_ms: int | None = None

    def __post_init__(self) -> None:
        if self.window_ms <= 0:
            raise ValueError("window_ms must be positive")
        if self.retention_ms is not None and (
            self.retention_ms < self.window_ms or self.retention_ms % self.window_ms
        ):
            raise ValueError("retention_ms must be a positive multiple of window_ms")

    @property
    def retention(self) -> int:
        return self.window_ms if self.retention_ms is None else self.retention_ms

    @property
    def window_us(self) -> int:
        return self.window_ms * 1000

    @property
    def retention_us(self) -> int:
        return self.retention * 1000

    @classmethod
    def from_retention_ms(cls, retention_ms: int) -> "StatsSettings":
        """One millisecond setting for both: window size and retention are the same length."""
        return cls(window_ms=int(retention_ms))


def one_machine(spark: SparkSession) -> bool:
    """Whether tasks run in this process, so that a private temporary folder is shared by all."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's intermediate tables and checkpoints.

    It lives under the cluster's shared checkpoint folder (`spark.checkpoint.dir`), so that
    written tables and streaming checkpoints survive the loss of any executor. Only a local
    session without that setting gets a private temporary folder, which is then also installed
    as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not one_machine(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="windtally-")
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return
    if not one_machine(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="windtally-"))
