"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text per language into a fixed number of buckets;
tasks add up their own counts before the shuffle. The log-probability matrix (buckets x languages)
has a fixed size and is broadcast. Scoring turns a slice of texts into bucket numbers at once and
adds up matrix rows per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.bytebpe import LETTER, _classes
from clicktally.llm.textarrays import bound_batches, code_points, mix, slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order, the buckets of all n-grams inside runs of letters, and the text each stands in.

    Letters are lower-cased, and anything else between words counts as one space.
    """
    lowered = [t.lower() for t in texts]
    _, points, bounds = code_points(lowered)
    letter = _classes()[points] == LETTER
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
    keep = letter.copy()
    same = owner[1:] == owner[:-1]
    keep[:-1] |= letter[1:] & same
    keep[1:] |= letter[:-1] & same
    owner = owner[keep]
    x = np.where(letter, points, np.uint32(32))[keep].astype(np.uint64)
    gram = np.zeros(len(x), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        if len(x) < order:
            return
        gram = gram[: len(x) - order + 1] * np.uint64(0x110001) + x[order - 1 :] + np.uint64(1)
        if order in ORDERS:
            inside = owner[: len(gram)] == owner[order - 1 :]
            yield (mix(gram[inside]) % np.uint64(BUCKETS)).astype(np.int32), owner[: len(gram)][inside]


def fit(labelled: DataFrame, alpha: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); rows with a null are left out.

    What reaches the driver is a count per language and bucket in use.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in slices(batch.column("text")):
                names, rows = np.unique(np.array(langs[first : first + len(texts)], object), return_inverse=True)
                for name in names:
                    seen.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                for row in rows:
                    seen[names[row]][BUCKETS] += 1
                for grams, owner in _grams(texts):
                    both = np.bincount(rows[owner] * BUCKETS + grams, minlength=len(names) * BUCKETS)
                    for i, name in enumerate(names):
                        seen[name][:BUCKETS] += both[i * BUCKETS : (i + 1) * BUCKETS]
        for name, n in seen.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    found = rows.mapInArrow(counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    languages = sorted(table["lang"].unique())
    grams = np.zeros((BUCKETS + 1, len(languages)))
    grams[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    texts, grams = grams[BUCKETS], grams[:BUCKETS]
    log_prob = np.log((grams + alpha) / (grams.sum(axis=0) + alpha * BUCKETS))
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(texts / max(texts.sum(), 1)))


def score(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability per n-gram (0 to 1)."""
    total = np.zeros((len(texts), len(model.languages)))
    size = np.zeros(len(texts), np.int64)
    for grams, owner in _grams(texts):
        own = np.bincount(owner, minlength=len(texts))
        used = np.flatnonzero(own)
        if len(used):
            first = (np.cumsum(own) - own)[used]
            for k in range(len(model.languages)):
                total[used, k] += np.add.reduceat(model.log_prob[:, k][grams], first, dtype=np.float64)
            size += own
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = np.argmax(total + model.log_prior, axis=1)
    mean = total / np.maximum(size, 1)[:, None]
    share = np.exp(mean - mean.max(axis=1, keepdims=True))
    confidence = share[np.arange(len(texts)), best] / share.sum(axis=1)
    langs = [model.languages[k] if n else UNKNOWN for k, n in zip(best, size, strict=True)]
    return langs, np.where(size > 0, confidence, 0.0)


def language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct ``(lang_pred, score)`` for a text column of ``docs``.

    ``score`` compares the languages by their probability per n-gram, so a long text is not sure by
    its length alone. A null text and one without a letter are ``und`` with score 0.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for _, texts in slices(column):
            found, confidence = score(shared.value, texts)
            langs += found
            scores += confidence.tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict.asNondeterministic()(text)
