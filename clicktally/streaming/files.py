"""Word counts kept current as text files arrive, read as a stream of files.

Spark's file stream source lists the landing folder, hands each new file to exactly one
micro-batch and records it in the query checkpoint. Each batch's token counts are merged into the
versioned word table of :mod:`clicktally.plans.ingest`, whose ledger of merged paths makes a
replayed batch (after a stop between the merge and the checkpoint commit) a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.plans.ingest import current_word_counts, merge_word_counts

LISTING_TASKS_PER_CORE = 4


def read_text_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing anywhere under ``path``, with the file they came from as ``path``.

    Spark lists many folders in a job of up to 10,000 tasks, one for each folder. This session's listings
    get a few tasks for each core instead, because a task takes longer to start than a folder to list.
    """
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(tasks, None) is None:
        spark.conf.set(tasks, LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), "value")


class StreamingWordCount:
    """``foreachBatch`` sink merging each batch's word counts into the table at ``state_path``."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self.state = state_path.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_word_counts(self.spark, f"{self.state}/counts", batch)

    def result(self) -> DataFrame:
        return current_word_counts(self.spark, f"{self.state}/counts")

    def run(self, stream: DataFrame, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.state}/_checkpoint")
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
