"""Session settings that every job relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings applied to any session a job receives.  Event times are epoch
# milliseconds interpreted in UTC; stateful streaming operators need RocksDB.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # rankings of up to so many rows are cut in each task before they are shuffled
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _expose_package() -> None:
    """Let Python workers started by this process import the package.

    On a cluster the package is shipped with ``--py-files`` (or installed);
    in local mode workers inherit this process's ``PYTHONPATH``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = os.environ.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = root + (os.pathsep + current if current else "")


_SHIPPED: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Send the package to the Python workers once per application (``addPyFile``).

    A session created elsewhere started its workers without this package on
    their path; jobs with pandas steps need it there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import tempfile
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-code-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume (UTC, AQE, RocksDB state)."""
    _expose_package()
    _ship_package(spark)
    for key, value in SESSION_CONF.items():
        try:
            if spark.conf.get(key, None) != value:
                spark.conf.set(key, value)
        except Exception:
            # Static settings of a running session cannot change; the
            # defaults then stand.
            pass
    return spark


def build_session(master: str = "local[*]", app: str = "eventide",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session configured for the operators."""
    _expose_package()
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage-cutting tables go below it, so that a
    lost executor (or a restarted driver) finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"
