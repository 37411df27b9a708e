"""The operators applied to whole tables of a folder, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import (
    bytebpe,
    contamination,
    languageid,
    licenses,
    ngrammodel,
    passages,
    phrases,
    simhash,
    suffixdedup,
    tokenfiles,
    vectorcodes,
)
from clicktally.sources.tables import read_table, scratch_dir


def in_fold(fold: int) -> Column:
    """Whether a document is in one of five folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return size and digests of both."""
    docs = read_table(spark, folder, "documents")
    round_trip = bytebpe.round_trip_column(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", round_trip(F.col("text")).alias("f")).select("doc_id", "f.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place in them."""
    path = scratch_dir(spark, "tokens")
    tokenfiles.write_token_files(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), path)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document; the score is that of the closest notice."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.license_notices(F.col("text")).alias("f")).select("doc_id", "f.*")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    likeness = F.transform("notices", lambda x: 1 - x["errors"] / F.greatest(F.length(x["matched"]), F.lit(1)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(likeness), F.lit(0.0))).alias("score"),
        "notices",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four folds of the documents and score all of them."""
    docs = read_table(spark, folder, "documents")
    model = ngrammodel.train(docs.where(~in_fold(1)))
    return ngrammodel.score(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from four folds of the labelled documents and predict all of them."""
    docs = read_table(spark, folder, "documents")
    model = languageid.fit(docs.where(~in_fold(0)))
    found = docs.select("doc_id", in_fold(0).alias("held_out"), languageid.language(docs, model).alias("f"))
    return found.select("doc_id", "held_out", "f.lang_pred", "f.score")


def near_duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand, nearly alike, in an earlier document."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, whole or slightly edited."""
    return contamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages that stand earlier are cut."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = suffixdedup.repeated_bytes(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        suffixdedup.kept_bytes("text", "repeated_spans").alias("kept"),
    )
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and rounding error of every embedding, and the error summed over each label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    codes, books = vectorcodes.encode(vectors, "vec_id")
    path = scratch_dir(spark, "vector-codes")
    codes.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").write.parquet(path)
    found = spark.read.schema("vec_id long, label int, code string, error long").parquet(path)
    labels = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 set phrases of each language that their parts explain least."""
    return phrases.set_phrases(read_table(spark, folder, "documents"))
