"""Session helpers: building a local session and locating shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Layout version of job outputs and streaming checkpoints; bumped when a job's
# stored state changes shape, so a new version never resumes an old checkpoint.
OUTPUT_VERSION = "v6"


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect.

    On a cluster, build the session from the cluster's own configuration
    instead; the jobs only rely on a UTC session time zone and on
    ``spark.checkpoint.dir`` naming a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wardline")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs, snapshots, quarantine tables and streaming
    checkpoints below it, so every executor and a restarted driver see them.
    Configure ``spark.checkpoint.dir`` itself: a folder set only on the
    SparkContext gets a per-application subfolder, so outputs and stream
    checkpoints would not be found again by a restarted application.  When
    the session names none, the SQL warehouse folder (the cluster's table
    storage) is used instead; the setting itself is left untouched.  Off a
    local master a warehouse on the machine's own disk is refused.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all machines share; none is set")
        root = warehouse.rstrip("/") + "/wardline-shared"
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder.

    The folder depends only on the job and the input, so a rerun replaces or
    resumes its own outputs and never mixes inputs.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/wardline/{OUTPUT_VERSION}/{job}/{tag}"
