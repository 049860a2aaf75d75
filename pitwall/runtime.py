"""Where jobs keep intermediate and output data.

On a cluster every job writes below the folder named by ``spark.checkpoint.dir``,
which must be shared by all executors.  Only a local session (tests, a laptop)
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    When the setting is absent and the session runs in local mode, a new
    temporary folder is created and registered as the checkpoint folder.
    A cluster session without the setting is an error: a machine-local folder
    would not be visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="pitwall-")
    sc.setCheckpointDir(folder)
    try:
        spark.conf.set(CHECKPOINT_KEY, folder)
    except Exception:
        # Some sessions refuse runtime changes of core settings; the
        # registered checkpoint folder above is what later calls read.
        pass
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def run_id() -> str:
    """A new, unique, time-ordered name for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:10]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/pitwall/{job}/{run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/pitwall/_checkpoints")


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` below ``root`` (local or remote URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"
