"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.gridcast.workDir"


def build_session(master: str | None = None, app_name: str = "gridcast",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the operators expect.

    Zone-less timestamps are used throughout; UTC keeps the few zoned Spark
    functions (``timestamp_millis``) aligned with wall-clock time. AQE stays on,
    but model jobs pin their own partition counts (see ``gridcast.models.runner``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.executorEnv.OMP_NUM_THREADS", "1")
               .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: the only heap).
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables a job writes.

    Uses ``spark.gridcast.workDir`` if set, else the cluster's
    ``spark.checkpoint.dir``. Only a local-mode session with neither set gets a
    fresh temporary folder, which also becomes its checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get(WORK_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.gridcast.workDir) to a shared folder")
        base = tempfile.mkdtemp(prefix="gridcast-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``; never reused."""
    return f"{work_dir(spark)}/gridcast/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``gridcast`` importable on executors for Python-worker jobs.

    Zips the package into the shared work folder and adds it with
    ``addPyFile`` once per application, so workers can import it even when
    the driver found it through a path the executors do not share.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    if "://" in local:
        # A remote work folder: build the zip on the driver's scratch space instead.
        local = tempfile.mkdtemp(prefix="gridcast-pkg-")
    target = os.path.join(local, "gridcast-pkg", uuid.uuid4().hex)
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "gridcast"), "zip",
                                  os.path.dirname(pkg_dir), "gridcast")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
