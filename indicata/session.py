"""Session settings and the shared working folder.

Jobs that materialise data (lake layers, snapshots, stream checkpoints) write under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
storage visible to every executor; it is read from the session, never invented, except
in local mode where no such folder exists yet and a private one is created once.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for time parts, ANSI arithmetic (bad
# input goes through try_* functions instead), adaptive execution for shuffle sizing
# and skewed joins, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "indicata",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand rows to Python functions in batches of about ``size`` instead of 10,000 rows, which
    can be large texts and lie in memory several times. Results don't depend on it. The setting
    stays in the session, as a table is computed only when it is read."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local mode (tests,
    a laptop), a private folder is created and registered as the checkpoint folder, so
    ``DataFrame.checkpoint`` and the jobs here agree on one place. On a cluster an unset
    value is an error: a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="indicata-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (for example an "
        "object-store prefix) so lake layers and checkpoints are visible cluster-wide"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
