"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution (coalescing, skew
# splitting, runtime broadcast of small sides), UTC timestamps and Arrow for
# the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "linkweave") -> SparkSession:
    """A local session with the recommended settings, for tests and laptops."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, which on a
    cluster must be shared storage that survives the loss of an executor.
    Only a local-mode session without the setting gets a fresh temporary
    folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # Local mode is one machine, so a local folder is shared by every
        # executor thread; on a cluster the setting must name shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkweave-ckpt-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call sparkContext.setCheckpointDir) before running this job")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/linkweave/{name}-{uuid.uuid4().hex[:12]}"


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full, escaped URI, which tasks can open with pyarrow."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri().toString()


def file_tasks(spark: SparkSession) -> int:
    """Tasks that list, read or write small files.  Their number is fixed, as the work lies in
    the number of files and few bytes would otherwise be left to one task."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


class Workspace:
    """Intermediate tables of one job run, in the shared checkpoint folder.

    Saving a table cuts its lineage: it is computed once, and what reads it
    survives the loss of an executor.  ``finish`` saves the job's result and
    removes the tables that this run saved before it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = scratch_path(spark, job)
        self._paths: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{len(self._paths)}-{name}"
        self._paths.append(path)
        # Writers hold a row group in memory until it is full.
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, keep: int = 0) -> None:
        """Remove the tables saved so far, but for the ``keep`` latest."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        ended = self._paths[:len(self._paths) - keep]
        for i, text in enumerate(ended):
            if text:
                path = jvm.org.apache.hadoop.fs.Path(text)
                path.getFileSystem(conf).delete(path, True)
                self._paths[i] = ""

    def finish(self, df: DataFrame) -> DataFrame:
        result = self.save(df, "result")
        self.drop(keep=1)
        return result


_SHIPPED: set[str] = set()


#: Whole pages and texts are long, so few are held in one batch on the way to
#: Python workers and when Parquet is read.  Each setting with Spark's default, which
#: is replaced; a session that sets another value keeps it.
LONG_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": ("67108864b", "4m"),
    "spark.sql.parquet.columnarReaderBatchSize": ("4096", "512"),
}


def ship_package(spark: SparkSession) -> None:
    """Make ``linkweave`` importable in executors' Python workers, and keep the
    batches sent to them small.

    Steps that run Python on executors (pandas UDFs, ``mapInPandas``,
    ``foreachPartition``) call this.  The package is zipped once per
    application and distributed with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import zipfile

    for key, (default, value) in LONG_ROW_CONF.items():
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="linkweave-pkg-"), "linkweave.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
