"""Session defaults and the shared folder that jobs write stage tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins from runtime
# sizes (a small share table becomes a broadcast, a skewed trade key is split)
# and coalesces the small shuffles that follow the pre-aggregations.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "catchflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    post-aggregation partition holds roughly 100-200 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, shared by all executors.

    When it is unset and Spark runs in local mode (tests, a laptop) a fresh
    folder under the system temporary directory is taken and registered as
    the checkpoint folder.  On a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="catchflow-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Where jobs store the stage tables derived from one source folder.

    The folder is keyed by the source path, so re-running a job over the same
    sources replaces its own earlier output instead of piling up copies.
    """
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/catchflow/{key}"
