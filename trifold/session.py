"""Shared folders and reliable checkpoints.

Jobs cut long lineages by writing tables to, and publish their outputs under,
the shared folder a cluster names in ``spark.checkpoint.dir``.
The setting is read from the session.  Only a local-mode session without the
setting gets a private temporary folder, so that tests and notebooks run
without configuration; a cluster session without it is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        base = configured.rstrip("/")
    elif sc.master.startswith("local"):
        base = _LOCAL_FOLDERS.setdefault(
            sc.applicationId, tempfile.mkdtemp(prefix="trifold-")
        )
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def jobs_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """Folder in the shared folder where the job ``name`` keeps its outputs.

    Runs over different ``source`` folders get different folders, so that
    resumable and streaming jobs never mix the progress of two inputs.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/trifold-jobs/{name}/{tag}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The result has no lineage beyond the written files, so it survives the
    loss of the executors that computed it, unlike a cached or locally
    checkpointed copy.  Writing a table computes ``df`` once; an eager
    ``DataFrame.checkpoint()`` without a cached copy computes it twice.
    Later reads are columnar, so jobs that need few columns read few.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/checkpoints/table-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
