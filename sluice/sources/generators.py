"""Generated lines, batch or streaming, made from an index column by integer
arithmetic only, so a retried task regenerates exactly the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The alphabet random words are drawn from.
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def numbered_line(index: Column) -> Column:
    """The text ``Number: <index>``."""
    return F.concat(F.lit("Number: "), index.cast("string"))


def random_word_line(index: Column, seed: int = 7, words: int = 4, letters: int = 2) -> Column:
    """A line of ``words`` lowercase words of ``letters`` letters, each letter
    picked by hashing the index, the seed and its position."""
    def letter(i: int) -> Column:
        pick = F.pmod(F.xxhash64(index, F.lit(seed), F.lit(i)), F.lit(len(LETTERS))) + 1
        return F.substring(F.lit(LETTERS), pick.cast("int"), 1)
    return F.concat_ws(" ", *[F.concat(*[letter(w * letters + j) for j in range(letters)]) for w in range(words)])


def sequence_lines(spark: SparkSession, n: int, partitions: int = 5) -> DataFrame:
    """``index, value`` for indexes 0..n-1 as ``Number: <index>`` lines."""
    return spark.range(0, n, 1, partitions).select(F.col("id").alias("index"), numbered_line(F.col("id")).alias("value"))


def rate_stream(spark: SparkSession, rows_per_second: int, partitions: int = 5) -> DataFrame:
    """An endless stream of increasing indexes at ``rows_per_second``."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", partitions).load().select(F.col("value").alias("index")))


def sequence_stream(spark: SparkSession, rows_per_second: int = 10, partitions: int = 5) -> DataFrame:
    """``Number: <index>`` lines at a fixed rate."""
    return rate_stream(spark, rows_per_second, partitions).withColumn("value", numbered_line(F.col("index")))


def random_word_stream(spark: SparkSession, rows_per_second: int = 100, seed: int = 7) -> DataFrame:
    """Lines of four random two-letter words at a fixed rate."""
    return rate_stream(spark, rows_per_second).withColumn("value", random_word_line(F.col("index"), seed))
