import random

import pytest
from pyspark.sql import functions as F

from clicktally.llm import fingerprints as fp


def hex_of(df):
    return {r.doc_id: r.f for r in df.select("doc_id", fp.fingerprint_text().alias("f")).collect()}


def test_odd_texts_have_defined_fingerprints(spark):
    rows = [
        (1, "The cat sat on the mat"), (2, "the  CAT sat\non the mat "), (3, "the cat sat on the hat"), (4, None), (5, ""), (6, " \n"),
        (7, "word"), (8, "x" * 50_000), (9, "one two " * 40_000), (7, "word"), (None, "no id"), (None, "no id"),
    ]
    df = spark.createDataFrame([(*r, "other", 1, 2) for r in rows], "doc_id long, text string, key string, high int, weight int")
    found = hex_of(fp.fingerprints(df))
    assert len(found) == 10 and all(len(f) == 32 for f in found.values())
    assert found[1] == found[2] != found[3]
    assert found[4] == found[5] == found[6] == "0" * 32
    assert len({found[i] for i in (1, 3, 7, 8, 9, None)}) == 6
    assert fp.fingerprints(df.limit(0)).count() == 0


def test_likeness_follows_shared_text(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    text = [rng.choice(words) for _ in range(900)]
    versions = [(part, " ".join(text[: part * 9] + [rng.choice(words) for _ in range(900 - part * 9)])) for part in (0, 33, 66, 90, 100)]
    p = fp.fingerprints(spark.createDataFrame(versions, "doc_id long, text string"))
    whole = p.where("doc_id = 100").select(F.col("high").alias("h"), F.col("low").alias("l"))
    like = {r.doc_id: r.x for r in p.crossJoin(whole).select("doc_id", fp.likeness(fp.differing_bits(*map(F.col, ("high", "low", "h", "l")))).alias("x")).collect()}
    assert like[100] == 1 and like[0] < 0.35 < like[66] < like[90] < 1


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_all_near_fingerprints_are_found_once(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(128) for _ in range(6)] + [0, (1 << 128) - 1]
    values = []
    for _ in range(300):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(128)
        values.append(value)
    values += values[:20]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    halves = lambda v: (signed(v >> 64), signed(v % (1 << 64)))
    df = spark.createDataFrame([(*halves(v), i) for i, v in enumerate(values)] + [(None, None, -1)], "high long, low long, near_copy int")
    pairs = [tuple(r) for r in fp.near_fingerprints(df.where("near_copy < 100"), df, radius).collect()]
    want = {(*halves(a), *halves(b)) for a in values[:100] for b in values if (a ^ b).bit_count() <= radius}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want
    near = fp.has_near_copy(df.where("high is not null").withColumnRenamed("near_copy", "row"), radius)
    assert {r.row: r.near_copy for r in near.collect()} == {
        i: any(i != j and (a ^ b).bit_count() <= radius for j, b in enumerate(values)) for i, a in enumerate(values)
    }
