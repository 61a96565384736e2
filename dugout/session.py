"""Session helpers: a tuned SparkSession and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Constraint propagation infers predicates from every alias and struct field of a plan;
# its cost grows exponentially with the wide window plans built here (seconds per join
# at any data size) while the filters it would add are already written explicitly.
PLAN_CONF = {"spark.sql.constraintPropagation.enabled": "false"}

DEFAULT_CONF = {
    **PLAN_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "dugout", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster, leave ``master`` unset so spark-submit decides; the cluster is
    expected to set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def tune_plans(spark: SparkSession) -> None:
    """Apply the planner settings these jobs rely on to a session."""
    for key, value in PLAN_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def at_once(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Results of independent ``jobs``, run side by side so that one fills the cores that
    another leaves idle between its stages."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and tables written by jobs.

    Uses ``spark.checkpoint.dir`` from the session. Only a local-mode session may
    fall back to a fresh temporary folder; a cluster must name a shared one, since a
    machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _folders.get(context.applicationId)
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = _folders[context.applicationId] = tempfile.mkdtemp(prefix="dugout-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for a table written in this run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
