"""From raw documents to training tokens: each stage takes all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import bytebpe, contamination, languageid, simhash, suffixdedup
from clicktally.llm.queries import vocabulary_file
from clicktally.sources.tables import read_table, scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told: null texts and texts without a letter.

    The classifier learns from the documents' own ``lang``. Without any labelled document, all stay.
    """
    model = languageid.fit(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_language", languageid.language(docs, model))
    return found.where(F.col("_language.lang_pred") != languageid.UNKNOWN).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are one document. Of rows without an id, only exact copies go.
    """
    copies = simhash.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()).dropDuplicates(["text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document, or earlier in the same one."""
    found = suffixdedup.repeated_bytes(docs)
    cut = found.withColumn("text", suffixdedup.kept_text("text", "repeated_spans"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def leave_out_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item, whole or slightly edited."""
    leaks = contamination.leak_column(read_table(spark, sf_dir, "benchmark"))
    return docs.withColumn("_leaks", leaks).where(F.size("_leaks") == 0).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and decode the ids to make sure that they give the text again."""
    round_trip = bytebpe.round_trip_column(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", round_trip(F.col("text")).alias("f"))
    same = F.col("f.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    n_tokens = (F.octet_length("f.ids") / 4).cast("long")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), F.col("f.ids").alias("token_ids"), same.alias("decodes")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", leave_out_benchmark_leaks),
    ("byte-level BPE tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
