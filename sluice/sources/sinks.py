"""Sinks: labelled outputs, hourly text folders, broker topics and databases.

Every writer takes its destination as an argument. Writes of one job run go
to a folder of their own, so a retried task or a rerun never mixes with
another run's files."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill the folder ``path``, unless it is there already.

    ``write`` gets a hidden folder beside it, which is renamed when complete. So a
    micro-batch that is repeated after a failure keeps what it had stored, readers
    never see half of a folder, and nothing is ever deleted."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    hidden = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write(hidden)
    if not fs.rename(hadoop_path(hidden), target):
        raise OSError(f"cannot rename {hidden} to {path}")


def store_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what a micro-batch gives in ``<path>/batch_id=<id>``, once."""
    write_once(df.sparkSession, f"{path}/batch_id={batch_id}", df.write.parquet)


def write_labelled(df: DataFrame, label_col: str, path: str) -> None:
    """Store each label's rows under ``<path>/<label_col>=<label>`` in one pass
    over the input, instead of one job per output. ``path`` must be new."""
    df.write.partitionBy(label_col).parquet(path)


def read_labelled(spark: SparkSession, path: str, label: str | None = None,
                  label_col: str = "label", schema: StructType | None = None) -> DataFrame:
    """Read back labelled outputs, all of them or one label.

    With the written ``schema``, a label without rows reads as no rows, also when
    nothing was written at all."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df if label is None else df.where(F.col(label_col) == label)


def hourly_text_writer(path: str, staging: str, file_bytes: int = 1 << 20,
                       prefix: str = "lines") -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that writes lines (``value``) to ``<path>/<yyyy-MM-dd HH>/`` by
    the hour of their ``ingest_time``, in files ``<prefix>-<batch>-<number>.log``.

    Spark first writes the whole micro-batch to a staging folder. Then its files are
    renamed into place. A micro-batch repeated after a failure finds the finished staging
    folder and goes on with the files that are still there, so each is committed once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, staged = batch.sparkSession, f"{staging}/batch_id={batch_id}"
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

        def stage(folder: str) -> None:
            rows = batch.select("value", F.date_format("ingest_time", "yyyy-MM-dd HH").alias("hour"), F.xxhash64("line_id").alias("_spread"))
            rows.persist()
            try:
                files = rows.groupBy("hour").agg(F.ceil(F.sum(F.octet_length("value") + 1) / file_bytes).alias("_files"))
                (rows.join(files, "hour").withColumn("file", F.pmod("_spread", "_files"))
                     .repartition("hour", "file").sortWithinPartitions("hour", "file").select("value", "hour", "file")
                     .write.partitionBy("hour", "file").option("lineSep", "\n").text(folder))
            finally:
                rows.unpersist()

        write_once(spark, staged, stage)
        for folder in fs.globStatus(hadoop_path(f"{staged}/hour=*")):
            hour = unquote(folder.getPath().getName().removeprefix("hour="))
            fs.mkdirs(hadoop_path(f"{path}/{hour}"))
            for part in fs.globStatus(hadoop_path(folder.getPath(), "file=*/part-*")):
                number = part.getPath().getParent().getName().removeprefix("file=")
                target = hadoop_path(f"{path}/{hour}/{prefix}-{batch_id}-{number}.log")
                if not fs.rename(part.getPath(), target):
                    raise OSError(f"cannot rename {part.getPath()} to {target}")
    return handle


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path``, unless it is there already."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def read_hourly_text(spark: SparkSession, path: str) -> DataFrame:
    """``bucket, value``: the folder and text of each line in hourly text folders."""
    name = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1)
    return (spark.read.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(F.replace(name, F.lit("%20"), F.lit(" ")).alias("bucket"), "value"))


def jdbc_append(df: DataFrame, url: str, table: str, batch_rows: int = 100,
                properties: dict | None = None, retries: int = 3) -> None:
    """Append rows by position to a relational table, ``batch_rows`` per
    statement batch. A missing table is made with the names of ``df``.

    A failed append is tried again up to ``retries`` times, and Spark repeats
    failed tasks, so rows may be written twice: delivery is at least once, as is logged."""
    logging.getLogger("sluice").warning("appending to %s: each row arrives at least once", table)
    try:
        df = df.toDF(*df.sparkSession.read.jdbc(url, table, properties=properties or {}).columns)
    except Py4JJavaError as e:
        logging.getLogger("sluice").info("table %s is not there yet: %s", table, e.java_exception)
    for attempt in range(retries + 1):
        try:
            (df.write.mode("append").option("batchsize", int(batch_rows))
               .jdbc(url, table, properties=properties or {}))
            return
        except Py4JJavaError:
            if attempt == retries:
                raise
            logging.getLogger("sluice").warning("append to %s failed; rows may be repeated by the next attempt", table)


def write_outputs(outputs: dict[str, DataFrame], path: str, label_col: str = "label") -> None:
    """Store several differently shaped results under their labels in one
    write: the frames are unioned by column name, missing columns as null."""
    frames = [df.withColumn(label_col, F.lit(label)) for label, df in outputs.items()]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    write_labelled(merged, label_col, path)
