"""Session helpers: recommended settings and the shared work folder.

Jobs that write snapshots, checkpoints or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared storage (HDFS,
S3, ABFS, ...) so that any executor, and a restarted driver, can read what was written.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle partitions
#: at run time and splits skewed join partitions (one customer can carry a large share of
#: all purchases).  On a large cluster also size ``spark.sql.shuffle.partitions`` for the
#: largest shuffle (about its input bytes / 256 MB, e.g. several thousand for tens of
#: terabytes); AQE then merges the small partitions of the many aggregated shuffles back
#: to the advisory size below.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "salescope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or return a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is created and
    registered as the checkpoint folder, so local runs and tests work out of the box.  On a
    cluster the setting is required: a machine-local folder would not survive the loss of
    the machine that wrote it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write")
    folder = tempfile.mkdtemp(prefix="salescope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_root(spark: SparkSession, job: str, folder: str) -> str:
    """The fixed place of what ``job`` makes of the data in ``folder``, under :func:`shared_dir`.

    Every run of the job publishes its snapshot there (:mod:`salescope.sources.snapshot`), so the
    current one can always be found."""
    folder = folder.rstrip("/")
    return f"{shared_dir(spark)}/{job}/{folder.rsplit('/', 1)[-1]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder
