"""What the corpus operators share: the rule for words, tables written between
steps, and numbering rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import fresh_dir, ship_package

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of input tables."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so that a lost executor costs a read and not a new
    computation, and it tells the planner the table's true size: a join then
    broadcasts it only when it is below ``spark.sql.autoBroadcastJoinThreshold``."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in column ``name``.

    No key's rows have to meet in one task. Each row keeps the input partition
    it came from; rows are numbered within (key, partition), and each such
    part starts where the key's earlier parts end."""
    at = stored(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    at = at.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (at.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    own = F.row_number().over(Window.partitionBy(key, "_part").orderBy("_at"))
    return (at.join(starts, [key, "_part"]).withColumn(name, F.col("_start") + own - 1)
            .drop("_at", "_part", "_start"))
