"""A stored search index of a corpus: the files and places where each word stands.

Words are dealt to a fixed number of folders by their hash, and sorted in each file, so a look-up reads
the folders of its words, and in them only the row groups whose range of words fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.operators.words import inverted_index

FOLDERS = 64
HASHED = "spark.sql.execution.useObjectHashAggregateExec"
SCHEMA = "word string, path string, n long, places array<struct<offset:long,pos:int>>, part int"


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_index(lines: DataFrame, index: str) -> None:
    """Write the index of all ``lines`` to a new folder."""
    spark = lines.sparkSession
    # A folder's words are dealt to several tasks by word and file, so a task holds little, also of a word of very many files.
    # Up to 200 tasks, Spark deals rows out without holding them.
    shares = max(3, int(spark.conf.get("spark.sql.shuffle.partitions")) // FOLDERS)
    share = F.pmod(F.xxhash64("word", "path"), F.lit(shares))
    entries = inverted_index(lines, FOLDERS * shares, part=_part(F.col("word")), share=share)
    entries = entries.drop("share").sortWithinPartitions("part", "word", "path")
    # Lists of very many keys are sorted anyway, with a copy of each key and again for the files. One sort does for all.
    before = spark.conf.get(HASHED)
    spark.conf.set(HASHED, "false")
    try:
        entries.write.partitionBy("part").parquet(index)
    finally:
        spark.conf.set(HASHED, before)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(index).drop("part")


def look_up(spark: SparkSession, index: str, words: list[str]) -> DataFrame:
    """The entries of the given words."""
    if not words:
        return read_index(spark, index).limit(0)
    parts = spark.createDataFrame([(w,) for w in words], "word string").select(_part(F.col("word"))).distinct().collect()
    stored = spark.read.schema(SCHEMA).parquet(index)
    return stored.where(F.col("part").isin([p for (p,) in parts]) & F.col("word").isin(words)).drop("part")
