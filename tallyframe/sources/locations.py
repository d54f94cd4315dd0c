"""Where jobs put the files they write when the caller gives no path.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach it and it survives the
loss of any one machine. Only a local-mode session without that setting gets a
fresh folder of its own, because there the local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``),
    also registered as the context's checkpoint folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tallyframe-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new, unused location for one run of ``job``: ``<root>/<job>/<run_id>``."""
    return f"{work_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved as a reliable checkpoint under the
    shared work folder; later plans read the saved files instead of
    recomputing ``df``, and its lineage is cut, so a lost executor costs a
    re-read, not a recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
