"""Session helpers: UTC time zone, checkpoint folder, and a local session builder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All jobs read and render timestamps in UTC, independent of the host zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...). Only when the
    setting is missing in a local session a fresh private folder is created
    and registered as the checkpoint directory; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="tracklake-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def local_session(app: str = "tracklake", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (tests and the CLI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TRACKLAKE_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tracklake`` importable on executors (Python tasks import it).

    When the package is installed on the executors, or shipped with
    ``spark-submit --py-files``, nothing is needed; otherwise the package folder
    is zipped once per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if os.environ.get("TRACKLAKE_INSTALLED_ON_EXECUTORS") == "1":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tracklake-pyfiles-"), "tracklake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)


def prepare(spark: SparkSession) -> SparkSession:
    """UTC session zone and the package available to Python tasks."""
    use_utc(spark)
    ship_package(spark)
    return spark
