"""Session helpers: the shared folder jobs write to, and checkpoints there."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a local session without it gets a fresh
    folder of its own, which is also registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="roadlens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for a job's outputs: ``<shared>/roadlens/<parts>``."""
    root = spark.conf.get("roadlens.output.dir", None) or os.path.join(shared_dir(spark), "roadlens")
    return os.path.join(root, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later stages do not recompute it.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def forget_size(df: DataFrame) -> DataFrame:
    """The same rows without Spark's estimate of their size, for frames that a loop builds on.

    Spark takes a join to be as large as the product of its sides, and a checkpoint keeps that
    number. Over the rounds of a loop its digits multiply and cost the driver memory and time.
    """
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)


def drop_checkpoint(df: DataFrame) -> None:
    """Delete the files of a frame that ``cut_lineage`` returned and that nothing reads any more."""
    jvm, context = df.sparkSession._jvm, df.sparkSession._jsc
    file = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if file.isDefined():
        path = jvm.org.apache.hadoop.fs.Path(file.get())
        path.getFileSystem(context.hadoopConfiguration()).delete(path, True)
