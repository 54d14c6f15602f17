"""Session settings and the shared work folder for jobs that write files."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders made for local applications that set none, by application id.
_own_roots: dict[str, str] = {}

# Rows that a Python task gets at once where whole texts are sent to it (see few_texts_at_once).
TEXTS_AT_ONCE = 1000
_ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def local_session(cores: int = 8, app: str = "kpiforge") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, adaptive execution on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no setting, a fresh folder is made and registered so that
    tests and single-machine runs work; on a cluster the setting is required, because
    a machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _own_roots.get(context.applicationId)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _own_roots[context.applicationId] = tempfile.mkdtemp(prefix="kpiforge-")
    if context.getCheckpointDir() is None or root not in context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    ``run`` names the run; without it a new unique name is taken, so separate runs
    never see each other's files.
    """
    return os.path.join(checkpoint_root(spark), "kpiforge", job, run or uuid.uuid4().hex)


@contextmanager
def few_texts_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside this context send at most TEXTS_AT_ONCE rows at once to Python tasks.

    Spark's usual 10,000 texts take tens of MB, several times over in the task and in the executor. The session's
    own setting holds again afterwards.
    """
    before = spark.conf.get(_ROWS_AT_ONCE)
    if not 0 < int(before) <= TEXTS_AT_ONCE:
        spark.conf.set(_ROWS_AT_ONCE, TEXTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_ROWS_AT_ONCE, before)
