"""Where results, stored tables and lineage cuts live.

Results are written under one shared folder that every executor can reach.
The folder is taken from the session: ``panelrank.output.dir`` if set, else a
``panelrank`` folder under the cluster's ``spark.checkpoint.dir``.  Only a
local-mode session with neither setting gets a fresh folder of its own, so a
job on a cluster never writes to one machine's local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "panelrank.output.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating one only in local mode."""
    sc = _context(spark)
    current = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc and not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    master = sc.master if sc else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="panelrank-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Shared base folder for written results and stored tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "panelrank")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the output root (created lazily by writers)."""
    return os.path.join(output_root(spark), "runs", f"{prefix}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise read and overwrite the same table, or where
    a long plan should survive lost executors without recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
