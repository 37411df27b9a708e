"""Operators that compare documents with each other, against brute force on small corpora."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from clicktally.llm import passages, simhash, suffixdedup


def prose(rng, n, words=2000):
    return " ".join(f"w{rng.randrange(words)}é" for _ in range(n))


def edited(rng, text, n):
    words = text.split(" ")
    for at in rng.sample(range(len(words)), n):
        words[at] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def small_corpus(seed=1):
    """Invented documents: copies, near copies, shared passages, repeated phrases and odd rows."""
    rng = random.Random(seed)
    shared, phrase = prose(rng, 70), "of the same short words " * 3
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[7], texts[7], edited(rng, texts[7] + " " + shared, 2), None, None, "", " ", "ab " * 900, "aaaa" * 200]
    texts += [f"{prose(rng, 40)} {shared} {prose(rng, 30)}" for _ in range(12)]
    texts += [f"{prose(rng, 5)} {phrase}{prose(rng, 5)}" for _ in range(12)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(3 * i, texts[k]) for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(small_corpus(), "doc_id long, text string").repartition(5).cache()


@pytest.mark.parametrize(("tree_size", "seed"), [(50_000, 0), (7, 1)])
def test_groups_equal_all_pairs(spark, monkeypatch, tree_size, seed):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**64, 12, dtype=np.uint64)
    values = [0, 2**64 - 1]
    for c in centres.tolist():
        for _ in range(25):
            c ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False))
            values.append(c)
    values = np.unique(np.array(values, np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    want = np.arange(len(values))
    while (new := np.where(near, want[None, :], len(values)).min(axis=1)).tolist() != want.tolist():
        want = new
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = simhash._links(frame, 4).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    a, b = np.array([place[r["src"]] for r in links]), np.array([place[r["dst"]] for r in links])
    assert simhash._join_groups(np.arange(len(values)), a, b).tolist() == want.tolist()


def test_near_copies_share_a_group(spark, corpus):
    rows = [(r["doc_id"], r["text"]) for r in corpus.collect()]
    got = simhash.near_duplicate_groups(corpus.union(corpus.where("doc_id = 9"))).collect()
    assert len(got) == len(rows) + 1
    fingerprints = {i: simhash.fingerprint_of(t, 4) % 2**64 for i, t in rows}
    for r in got:
        reach, new = {r["doc_id"]}, [r["doc_id"]]
        while new:
            at = new.pop()
            near = [i for i, f in fingerprints.items() if i not in reach and (f ^ fingerprints[at]).bit_count() <= 4]
            reach.update(near)
            new += near
        assert r["component_id"] == min(reach)


def repeats(rows):
    """Bytes that a string of 100 bytes with an earlier start covers, by looking at every string."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - suffixdedup.LENGTH + 1):
            string = data[i : i + suffixdedup.LENGTH]
            if string in seen:
                gone[i : i + suffixdedup.LENGTH] = b"\1" * suffixdedup.LENGTH
            seen.add(string)
        out[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize(("run", "small"), [(100_000, 8), (40, 2)])
def test_repeated_bytes_equal_brute_force(spark, corpus, monkeypatch, run, small):
    monkeypatch.setattr(suffixdedup, "RUN_SUFFIXES", run)
    monkeypatch.setattr(suffixdedup, "SMALL_GROUP", small)
    rows = [(r["doc_id"], r["text"]) for r in corpus.collect()]
    want = repeats(rows)
    found = suffixdedup.repeated_bytes(corpus.selectExpr("doc_id", "text", "'clash' as tie", "1 as start"))
    got = found.select("doc_id", suffixdedup.kept_bytes("text", "repeated_spans").alias("kept")).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want


def test_merged_runs_are_sorted_and_know_their_prefixes():
    rng = random.Random(8)
    made = [("".join(rng.choices("ab", k=rng.randint(1, 12))).encode(), b"l", (i, 0, i)) for i in range(500)]
    for k in (1, 2, 5, 9):
        merged = list(suffixdedup.merge_runs([suffixdedup.write_run(sorted(made[i::k])) for i in range(k)]))
        assert [m[1] for m in merged] == sorted(m[0] for m in made)
        before = b""
        for shared, suffix, _, _ in merged:
            assert shared == suffixdedup.shared_prefix(before, suffix)
            before = suffix


def test_passages_across_documents(spark, corpus):
    rows = {r["doc_id"]: r["text"] for r in corpus.collect()}
    got = passages.repeated_passages(corpus).collect()
    grams = {}
    for doc_id in sorted(rows):
        words = (rows[doc_id] or "").split()
        for i in range(len(words) - passages.WORDS + 1):
            grams.setdefault(tuple(words[i : i + passages.WORDS]), set()).add(doc_id)
    later = {d for docs in grams.values() for d in docs if d != min(docs)}
    assert later <= {r["doc_id"] for r in got}
    for r in got:
        own, other = rows[r["doc_id"]].split(), rows[r["match_doc_id"]].split()
        assert r["match_doc_id"] < r["doc_id"] and r["end_word"] <= len(own) and r["match_end_word"] <= len(other)
        shared = set(own[r["start_word"] : r["end_word"]]) & set(other[r["match_start_word"] : r["match_end_word"]])
        assert r["similarity"] >= passages.SIMILARITY and shared


def test_short_passages_with_an_edit_are_found(spark):
    rng = random.Random(8)
    rows, close = [], set()
    for i in range(150):
        shared = prose(rng, rng.randint(50, 60), 10**6).split(" ")
        changed = [*shared[:25], "changed", *shared[26:]]
        texts = [" ".join([prose(rng, 40, 10**6), *words, prose(rng, 40, 10**6)]) for words in (shared, changed)]
        rows += [(2 * i, texts[0]), (2 * i + 1, texts[1])]
        hashes, bounds = passages.shingles(texts)
        a, b = ([set(h[k : k + 46].tolist()) for k in range(len(h) - 45)] for h in (hashes[: bounds[1]], hashes[bounds[1] :]))
        if any(len(x & y) >= passages.SIMILARITY * len(x | y) for x in a for y in b):
            close.add(2 * i + 1)
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(close) == 150 and {r["doc_id"] for r in got} <= close
    assert len({r["doc_id"] for r in got}) >= 0.9 * len(close)


def test_sliding_likeness_equals_that_of_sets():
    rng = np.random.default_rng(5)
    own, other = rng.integers(0, 60, 200), rng.integers(0, 60, 150)
    sliding, size = passages.SlidingLikeness(own, other), passages.WORDS - passages.SHINGLE + 1
    for shift in (-30, 0, 7, -170):
        for start in [*range(20, 90), *range(95, 155)]:
            a, b = set(own[start : start + size]), set(other[max(start + shift, 0) : max(start + shift + size, 0)])
            assert sliding.at(start, start + shift) == len(a & b) / len(a | b)


def test_later_documents_that_are_close_to_each_other_only_are_linked(spark):
    rng = random.Random(21)
    rows, pairs = [], set()
    for i in range(0, 400, 4):
        words = prose(rng, 50, 10**6).split(" ")
        # The first two have too little of the passage to be close to it, but most of its minima.
        versions = [words[:43], words[7:], words, [*words[:25], "changed", *words[26:]]]
        rows += [(i + k, " ".join([prose(rng, 40, 10**6), *part, prose(rng, 40, 10**6)])) for k, part in enumerate(versions)]
        pairs.add((i + 3, i + 2))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["match_doc_id"]) for r in got}
    assert found <= pairs and len(found) >= 0.9 * len(pairs)
    assert {(r["start_word"], r["end_word"]) for r in got} == {(40, 90)}


@pytest.mark.parametrize("seed", range(4))
def test_close_sets_are_linked_or_have_a_common_neighbour(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**32, (6, 46))
    values = base[rng.integers(0, 6, 150)]
    for row in values:
        at = rng.integers(0, 46, rng.integers(0, 7))
        row[at] = rng.integers(0, 2**32, len(at)) if rng.random() < 0.7 else row[0]
    group, doc = rng.integers(0, 2, 150), rng.integers(0, 60, 150)
    a, b, likeness = passages.close_sets(group, doc, np.ones(150, bool), values)
    sets = [set(row) for row in values.tolist()]
    near = lambda x, y: len(sets[x] & sets[y]) >= passages.SIMILARITY * len(sets[x] | sets[y])
    linked = [{i} for i in range(150)]
    for x, y, s in zip(a.tolist(), b.tolist(), likeness.tolist(), strict=True):
        assert group[x] == group[y] and doc[x] != doc[y] and near(x, y)
        assert s == len(sets[x] & sets[y]) / len(sets[x] | sets[y])
        linked[x].add(y)
        linked[y].add(x)
    for x in range(150):
        for y in range(x):
            if group[x] == group[y] and doc[x] != doc[y] and near(x, y):
                copies = [{z for z in range(150) if group[z] == group[i] and sets[z] == sets[i]} for i in (x, y)]
                around = [set().union(*(linked[z] for z in part)) for part in copies]
                assert around[0] & around[1]


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    rng = random.Random(10)
    shared, parts = prose(rng, 70), [prose(rng, 60) for _ in range(5)]
    rows = [(1, f"{parts[0]} {shared} {parts[1]}"), (2, f"{parts[2]} {shared} {parts[3]} {shared} {parts[4]}")]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for start in (60, 190):
        assert any(r["start_word"] <= start + 10 and r["end_word"] >= start + 60 and r["end_word"] <= start + 80 for r in got)


def test_a_match_may_start_before_its_text(spark):
    rng = random.Random(14)
    shared = prose(rng, 50, 10**6).split(" ")
    rows = [(1, " ".join([*shared[2:], prose(rng, 40)])), (2, " ".join([prose(rng, 30), *shared, prose(rng, 40)]))]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert min(r["match_start_word"] for r in got) == 0 and max(r["match_end_word"] for r in got) >= 48
    assert min(r["start_word"] for r in got) <= 30 and max(r["end_word"] for r in got) >= 80


def test_texts_are_compressed_before_they_travel():
    texts = ["", *(prose(random.Random(i), 300) for i in range(5))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], names=["doc_id", "text"])
    (packed,) = passages._packed(iter([batch]))
    assert [zlib.decompress(t).decode() for t in packed.column(1).to_pylist()] == texts
    assert packed.column(1).nbytes < 0.6 * batch.column(1).nbytes


def test_pipeline_stages(spark, workdir):
    rng = random.Random(9)
    item, shared = prose(rng, 30), prose(rng, 40)
    clean = [prose(rng, 120) for _ in range(20)]
    texts = [*clean, clean[3], None, "", "12 34", f"{prose(rng, 60)} {item} {prose(rng, 60)}", *(f"{prose(rng, 60)} {shared}" for _ in range(2))]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(0, clean[0], "en", "s", 1), (None, prose(rng, 50), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, workdir).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([*range(20), 25, 26, None])
    assert all(r["decodes"] for r in got)
    sizes = {r["doc_id"]: r["n_tokens"] for r in got}
    assert sizes[26] < 0.75 * sizes[25]
