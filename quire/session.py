"""Session settings and the shared working folder.

Jobs that cut lineage (``checkpoint()``), keep streaming progress or write intermediate tables
need a folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never invents one there.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "quire", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (AQE on, UTC, Arrow, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). A local-mode
    session without it gets a new temporary folder, which is then set as its checkpoint
    directory; any other session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_context_suffix(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quire-")
    sc.setCheckpointDir(folder)
    return folder


def _strip_context_suffix(path: str) -> str:
    # setCheckpointDir appends a per-application subfolder; use its parent as the shared root.
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    parent = os.path.dirname(path.rstrip("/"))
    return parent or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's intermediate output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors call this; it zips the package into the shared
    folder and adds it with ``addPyFile``, so executors that were not installed with the
    package can still import it. Nothing is done when workers can already import it.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if sc.master.startswith("local") and importlib.util.find_spec("quire") is not None:
        # Local workers inherit the driver's environment; make sure they see this package's parent.
        parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
        if parent in paths:
            _SHIPPED.add(app)
            return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive is read once by the driver, which serves it to executors.
    target = tempfile.mkdtemp(prefix="quire-pyfiles-")
    archive = os.path.join(target, "quire.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
