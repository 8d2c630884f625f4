"""Where jobs put the folders they write: under the cluster's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach. Jobs that
need to write intermediate or report folders create a fresh, uniquely named folder under
it, so concurrent or repeated runs never collide and nothing outside that folder is
touched. Only a local session without that setting gets a fresh temporary folder, which
is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written intermediates: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "a machine-local folder does not survive lost executors"
        )
    root = tempfile.mkdtemp(prefix="area-analytics-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, named after what it will hold."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored reliably in the shared folder, lineage cut.

    Unlike a local checkpoint, the stored copy survives the loss of the executors that
    computed it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written once to the shared folder and read back, lineage cut.

    Unlike a checkpoint, the stored table has a known size. Use it in loops: the planner
    multiplies the guessed sizes of checkpointed tables with every join.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
