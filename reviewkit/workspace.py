"""Where jobs keep the tables, checkpoints and files they write.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it back and a lost
executor never takes written results with it.  When the setting is absent
and Spark runs in local mode, a fresh temporary folder is registered as the
checkpoint folder; on a cluster an absent setting is an error, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="reviewkit-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fingerprint(text: str) -> str:
    """Short stable name for an input location."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new output folder for one run of ``job`` over the inputs in ``tables_dir``.

    Results of earlier runs stay readable, and no run meets their tables.
    """
    return f"{shared_dir(spark)}/reviewkit/{job}/{fingerprint(tables_dir)}/{uuid.uuid4().hex}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` (streaming runs, scratch)."""
    return f"{shared_dir(spark)}/reviewkit-runs/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` in the checkpoint folder and return the reloaded plan.

    Used by iterative operators so plans stay short and a lost executor only
    recomputes from the last checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as Parquet into a folder of its own and return it reread.

    Unlike a checkpoint, the reread table's size is known to the optimizer.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
