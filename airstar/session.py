"""Session-level helpers: the shared scratch folder and size-checked broadcasts."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("airstar")

# Largest side, in rows, that a join may broadcast. Dimension-sized tables (cities, hours,
# partitions) stay far below it; anything larger takes a shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there, so every executor sees them and a lost
    executor never takes the only copy with it. When the setting is absent and Spark runs in
    local mode (tests, a laptop), a fresh temporary folder is used and recorded in the session.
    On a cluster without the setting this raises rather than writing to one machine's disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="airstar-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one job's outputs."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Call it on small sides (dimension tables, the registry): the row count is
    an action over the side's plan. Beyond the bound the frame is returned unmarked and the join
    falls back to a shuffle join.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("side of %d rows exceeds the broadcast bound %d; using a shuffle join", n, max_rows)
    return df
