"""Token and line statistics over a corpus of text lines.

Input is a line table ``(path, offset, value)``. Tokens come from one built-in regular-expression
extraction per line (:func:`clicktally.functions.tokens.token_array`); counting is a grouped
aggregation with map-side partial counts, so frequent words ("the") cost one row per task in the
shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.logline import line_text, materialize
from clicktally.functions.tokens import is_blank_line, token_array
from clicktally.operators.flags import ranked_top


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``path, offset, pos`` (0-based within the line), ``word``."""
    return lines.select(
        "path", "offset", F.posexplode(token_array(F.col("value"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """Token occurrences as ``word`` (plus any ``keep`` columns), without positions."""
    return lines.select(*keep, F.explode(token_array(F.col("value"))).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (byte-exact) over all lines."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each token within each file."""
    return words(lines, "path").groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_file_frequency(lines: DataFrame) -> DataFrame:
    """Per token: the files containing it and its total occurrences (for rarity weighting)."""
    per_file = word_count_per_file(lines)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens; ties go to the word first in UTF-8 byte order."""
    ranked = ranked_top(word_count(lines), k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def corpus_totals(lines: DataFrame) -> DataFrame:
    """One row: files, lines, blank lines, bytes, tokens and distinct words (zeros when empty).

    Two global aggregates - one over lines, one over distinct words - are stacked and summed into
    a single row, so no join is needed.
    """
    per_line = lines.select(
        "path", F.col("value"), F.size(token_array(F.col("value"))).alias("n_tok")
    )
    line_stats = per_line.agg(
        F.count_distinct("path").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_tok") == 0).alias("n_blank"),
        F.sum(F.octet_length("value").cast("long")).alias("n_bytes"),
        F.sum(F.col("n_tok").cast("long")).alias("n_tokens"),
        F.lit(None).cast("long").alias("n_words"),
    )
    word_stats = words(lines).agg(F.count_distinct("word").alias("n_words")).select(
        *[F.lit(None).cast("long").alias(c) for c in ("n_files", "n_lines", "n_blank", "n_bytes", "n_tokens")],
        "n_words",
    )
    cols = ["n_files", "n_lines", "n_blank", "n_bytes", "n_tokens", "n_words"]
    both = line_stats.unionByName(word_stats)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])


def corpus_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct words and the longest line in bytes."""
    per_line = lines.select("path", "value", F.size(token_array(F.col("value"))).alias("n_tok"))
    line_stats = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_tok") == 0).alias("n_blank"),
        F.sum(F.col("n_tok").cast("long")).alias("n_tokens"),
        F.max(F.octet_length("value").cast("long")).alias("max_line_bytes"),
    )
    distinct_words = word_count_per_file(lines).groupBy("path").agg(F.count(F.lit(1)).alias("n_words"))
    return line_stats.join(distinct_words, "path", "left").select(
        "path", "n_lines", "n_blank", "n_tokens",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), "max_line_bytes",
    )


def repeated_corpus_lines(lines: DataFrame) -> DataFrame:
    """Line texts (trailing CR dropped) with a token that occur in two or more rows."""
    texts = lines.select("path", line_text(F.col("value")).alias("line")).where(~is_blank_line(F.col("line")))
    return texts.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_files")
    ).where(F.col("n_rows") >= 2)


def duplicate_corpus_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content equals another file's: ``path, group_first, n_files``.

    A file's content is its values in offset order. Since a line's offset fixes its place, two
    files are identical exactly when they hold the same set of ``(offset, value)`` pairs. Each
    file is reduced to a fingerprint - line count, byte total and two independent 64-bit
    order-free hash folds of its ``(offset, value)`` pairs - with one aggregation per file, and
    files are grouped by fingerprint. No file's lines are ever gathered in one place.
    """
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value").cast("long")).alias("n_bytes"),
        F.bit_xor(F.xxhash64("offset", "value")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second fold"), "value", "offset")).alias("h2"),
    )
    fp = ["n_lines", "n_bytes", "h1", "h2"]
    groups = per_file.groupBy(*fp).agg(
        F.min("path").alias("group_first"), F.count(F.lit(1)).alias("n_files")
    ).where(F.col("n_files") >= 2)
    return per_file.join(groups, fp).select("path", "group_first", "n_files")


def word_collocations(lines: DataFrame, min_n: int = 5) -> DataFrame:
    """Neighbouring words that stand together more often than their own frequencies suggest.

    ``lift`` is the count of the pair times that of all pairs, over the product of the pairs that begin
    with the first word and those that end with the second. Pairs lie within one line, occur ``min_n``
    times at least, and have a lift above 1.
    """
    if isinstance(min_n, bool) or not isinstance(min_n, int) or min_n < 1:
        raise ValueError("min_n must be a positive integer")
    tokens = materialize(lines.select("value"), words=token_array(F.col("value"))).select("words")
    behind = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = tokens.where(F.size("words") > 1).select(
        F.explode(F.arrays_zip(F.col("words").alias("word_a"), behind.alias("word_b"))).alias("p")
    ).select("p.*").where(F.col("word_b").isNotNull())
    # How often a word is first and second in a pair follows from its place in the line: no pair is needed.
    placed = tokens.select(F.size("words").alias("size"), F.posexplode("words").alias("pos", "word")).where("size > 1")
    ends = placed.groupBy("word").agg(
        F.count_if(F.col("pos") < F.col("size") - 1).alias("n_a"), F.count_if(F.col("pos") > 0).alias("n_b")
    )
    total = F.broadcast(ends.agg(F.sum("n_a").alias("n_all")))
    often = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_n)
    found = often.join(ends.select(F.col("word").alias("word_a"), "n_a"), "word_a")
    found = found.join(ends.select(F.col("word").alias("word_b"), "n_b"), "word_b").join(total)
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    together, alone = exact("n", "n_all"), exact("n_a", "n_b")
    return found.where(together > alone).select("word_a", "word_b", "n", (together.cast("double") / alone.cast("double")).alias("lift"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and rare in the others.

    A word's weight is its count in the file times the logarithm of all files over those that have it.
    Words of every file are left out. Ties at six decimals go to the word first in byte order.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    per_file = word_count_per_file(lines)
    n_all = F.broadcast(lines.agg(F.count_distinct("path").alias("n_all")))
    # A word has one row for each of its files: counting them in place saves a second count of all words and a join.
    rare = per_file.withColumn("n_files", F.count(F.lit(1)).over(Window.partitionBy("word"))).join(n_all).where(F.col("n_files") < F.col("n_all"))
    weighed = rare.withColumn("weight", F.col("n") * F.ln(F.col("n_all") / F.col("n_files")))
    best = Window.partitionBy("path").orderBy(F.round("weight", 6).desc(), F.asc("word"))
    ranked = weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "n", "weight")


def inverted_index(lines: DataFrame, tasks: int | None = None, **dealt: Column) -> DataFrame:
    """Per word and file, the word's places: ``word, path, n, places`` with places in order.

    Rows with equal ``dealt`` columns, which must follow from ``word`` and ``path``, come to the same task,
    of ``tasks`` if given. The first of them leads the keys, so aggregation by sorting leaves the rows in its order, then by word and path.
    """
    places = F.array_sort(F.collect_list(F.struct("offset", "pos")))
    tokens = tokenize(lines).withColumns(dealt)
    if dealt:
        tokens = tokens.repartition(tasks, *dealt) if tasks else tokens.repartition(*dealt)
    first, others = [*dealt][:1], [*dealt][1:]
    return tokens.groupBy(*first, "word", "path", *others).agg(F.count(F.lit(1)).alias("n"), places.alias("places"))
