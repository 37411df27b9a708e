import math

import numpy as np
import pytest

from clicktally.llm.vectorcodes import encode


def by_hand(rows, parts, entries, rounds, scale=256):
    """Every distance of every round, without bounds."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([r[1] for r in kept], np.float64) * scale).astype(np.int64).reshape(len(kept), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()

    def nearest():
        squares = ((whole[:, :, None, :] - books[None]) ** 2).sum(-1)
        return squares.argmin(-1), squares.min(-1).sum(-1)

    for _ in range(rounds):
        chosen, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = whole[chosen[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    chosen, error = nearest()
    return sorted((r[0], c.astype(np.uint8).tobytes(), int(e)) for r, c, e in zip(kept, chosen, error, strict=True)), books


@pytest.mark.parametrize(("entries", "rounds", "spread"), [(64, 2, 0.2), (16, 6, 0.05), (200, 3, 3.0), (1, 2, 1.0)])
def test_codes_are_those_of_all_distances(spark, entries, rounds, spread):
    rng = np.random.default_rng(entries)
    vectors = rng.normal(0, spread, (1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies
    vectors[400:600] = vectors[rng.integers(0, 5, 200)] + rng.normal(0, 0.004, (200, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors.astype(np.float32))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    codes, books = encode(df, "vec_id", parts=4, entries=entries, rounds=rounds)
    want, want_books = by_hand(rows, 4, entries, rounds)
    assert (books.entries == want_books).all()
    assert sorted((r.row.vec_id, bytes(r.code), r.error) for r in codes.collect()) == want


def test_odd_vectors_and_columns(spark):
    rows = [
        (3, None, "a", 1), (4, [1.0, None], "b", 2), (5, [float("nan"), 0.0], None, 3), (6, [float("inf"), 0.0], None, 3),
        (None, [0.5, -0.001], "c", None), (1, [0.5, 0.25], None, 4), (1, [0.5, 0.25], None, 4), (2, [-7.0, 9.0], "c", 5),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, row int")
    codes, books = encode(df, "vec_id", parts=2, entries=64)
    found = codes.collect()
    assert sorted((r.row.vec_id or 0, r.row.code, r.error) for r in found) == sorted([(0, "c", 0), (1, None, 0), (1, None, 0), (2, "c", 0)], key=lambda r: r[0])
    assert books.entries.shape == (2, 4, 1) and books.entries[1, 0, 0] == -1
    nothing, books = encode(df.where("vec_id between 3 and 6"), "vec_id", parts=2)
    assert nothing.count() == 0 and books.entries.size == 0
    with pytest.raises(Exception, match="one length"):
        encode(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>").coalesce(1), "vec_id", parts=1)
