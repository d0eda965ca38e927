"""Session settings and shared work folders.

Jobs that must write intermediate or final files (stream checkpoints, round
trips, catalog tables) place them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes written state with it.  Only a local-mode session without
that setting gets a fresh temporary folder, which is then also registered as
its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already registered with the
    SparkContext).  When neither is set and the session runs in local mode, a
    new temporary folder is created and registered; on a cluster an unset
    folder is an error, because a machine-local folder would not survive the
    loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their state"
        )
    root = tempfile.mkdtemp(prefix="gantry-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created here; Spark writers create it on first write.
    Each call returns a different path, so reruns never collide.
    """
    return f"{checkpoint_root(spark)}/gantry/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
