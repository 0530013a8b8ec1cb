"""Session helpers: the shared work folder and a local session for tools."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so it must be storage
    every executor can reach. It is read from the session and never invented.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the work folder."""
    return f"{work_dir(spark)}/horizoncast/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set ``spark.checkpoint.dir`` to ``path`` only when the session has none."""
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the tests and tools expect."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("horizoncast")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(spark: SparkSession, df, job: str, name: str):
    """Write ``df`` as Parquet below the work folder and read it back.

    Cuts the lineage before iterative or repeated use (model fits, several
    scorings): a lost executor then re-reads the table instead of replaying
    the whole plan.
    """
    path = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """Tables that one run of a job keeps below the work folder.

    ``store`` cuts lineage: a lost executor re-reads the table instead of
    replaying the plan. ``drop`` removes tables of this run once nothing reads
    them any more; it touches no folder that this object did not write.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self._paths: dict[str, str] = {}

    def store(self, df, name: str):
        path = f"{self.root}/{uuid.uuid4().hex[:8]}-{name}"
        self._paths[name] = path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python on executors need it. The package is zipped beside
    the driver, and ``addPyFile`` has Spark serve it to every executor.
    """
    import os
    import tempfile
    import zipfile

    import horizoncast

    sc = spark.sparkContext
    if getattr(sc, "_horizoncast_shipped", False):
        return
    root = os.path.dirname(horizoncast.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="horizoncast-"), "horizoncast.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._horizoncast_shipped = True
