"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by the session.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Jobs write intermediate tables
    and published tables below it.  Only a local session without one gets
    a fresh folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share before running contrail jobs")
        # A local session runs every task in this process, so a folder of
        # this machine is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/contrail/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Reliable checkpoints survive the loss of executors, unlike local
    checkpoints, and stop long iterative plans from growing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
