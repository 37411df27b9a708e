"""Operators that work text by text, against plain versions of the same rules."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktally.llm import bytebpe, contamination, languageid, licenses, ngrammodel, simhash, tokenfiles
from clicktally.llm.simple8b import pack, unpack

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(4)
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "a", "É", "1", "²", " ", "!", "😀", "'s", "word", "\u0085"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(1500)]
    # Long words of two letters whose weighted letter sums are equal for many weights.
    swapped = ["".join("ab"[(i.bit_count() + first) % 2] for i in range(1024)) for first in (0, 1)]
    return [*swapped, None, "", " ", "one two  three\n", "x" * 3000, "long " * 5000, "<|endoftext|>", *made, "one two  three\n"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 97 else None, t, "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_encoding_equals_tiktoken_and_decodes(spark, odd):
    tokens = bytebpe.read_ranks(RANKS)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encode, decode = bytebpe.codec_columns(spark, RANKS)
    rows = odd.withColumn("got", encode(F.col("text"))).withColumn("back", decode(F.col("got")))
    rows = rows.withColumn("both", bytebpe.round_trip_column(spark, RANKS)(F.col("text"))).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        assert np.frombuffer(r["got"], "<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")
        assert (r["both"]["ids"], r["both"]["decoded"]) == (r["got"], r["back"])


def test_perfect_hash_gives_each_entry_its_own_slot():
    tokens = [str(i).encode() for i in range(3000)]
    table = bytebpe.PerfectHash(tokens)
    assert sorted(table.ids) == list(range(3000))
    assert table.find([b"17", b"x", b""]) == [17, -1, -1]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 3000])
def test_simple8b_round_trip(n):
    rng = np.random.default_rng(n)
    for top in (1, 2, 300, 50_000, 2**40, 2**63):
        values = rng.integers(0, top, n, dtype=np.uint64) >> rng.integers(0, 20, n).astype(np.uint64)
        assert (unpack(*pack(values), n) == values).all()


def test_token_files_hold_the_stream_in_document_order(spark, workdir, monkeypatch):
    rows = [(i, t) for i, t in enumerate(odd_texts()[:400])]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(tokenfiles, "CHUNK_IDS", 500)
    tokenfiles.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), DEFINITION, f"{workdir}/t")
    library = Tokenizer.from_file(DEFINITION)
    library.encode_special_tokens = True
    start = 0
    for got, (doc_id, text) in zip(tokenfiles.read_token_files(spark, f"{workdir}/t").orderBy("doc_id").collect(), sorted(rows, key=lambda r: r[0]), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got["doc_id"], got["start"], np.frombuffer(got["token_ids"], "<u4").tolist()) == (doc_id, start, want)
        start += len(want)


def test_fingerprints_follow_their_definition():
    for text in odd_texts()[:300]:
        words = [w for w in regex.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
        grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(text, 4) % 2**64 == want


def test_license_phrases_and_notices():
    text = "É x. Licensed under CC-BY 4.0\nReleasd under teh MIT License. ALL rights  reserved, all rights reserved"
    found = licenses.scan(text)
    assert found["n_words"] == 19
    assert [(p["label"], p["word"]) for p in found["phrases"]] == [("cc-by", 4), ("reserved", 13), ("reserved", 16)]
    notices = {n["label"]: n for n in found["notices"]}
    assert notices["cc-by"]["errors"] == 0 and notices["cc-by"]["first_word"] == 2
    assert notices["mit"]["matched"] == "releasd under teh mit license" and 0 < notices["mit"]["errors"] <= 3
    assert (notices["mit"]["first_word"], notices["mit"]["last_word"]) == (8, 12)
    assert licenses.scan(None) == {"n_words": 0, "phrases": [], "notices": []}
    assert not licenses.scan("the license of the mit, under release")["notices"]


def test_items_are_found_within_their_budget(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    budget = contamination.ItemIndex.budget(item)
    typed = list(item)
    for at in rng.sample(range(len(item)), budget - 1):
        typed[at] = "z"
    docs = [(1, prose(200)), (2, f"{prose(50)} {item.upper().replace(' ', ', ')}. {prose(50)}"), (3, prose(9) + " " + "".join(typed)),
            (4, None), (5, ""), (6, item[: len(item) // 2]), (None, item), (2, prose(5))]
    items = spark.createDataFrame([(7, item), (8, None), (9, "?!"), (10, prose(30))], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    got = {r["doc_id"]: (r["item_id"], r["edits"]) for r in found}
    assert set(got) == {2, 3, None} and got[2] == (7, 0) and got[None] == (7, 0)
    assert got[3][0] == 7 and 0 < got[3][1] <= budget - 1


def test_items_without_their_beginning_are_found_in_every_text():
    item = "which of these rivers flows through the largest number of countries on its way to the sea"
    index = contamination.ItemIndex([(7, item)])
    texts = [item[2:], "some other text", item[2:] + " and more", item[:-2], item[1:]]
    assert [(text, edits) for text, _, edits, _ in index.search(texts)] == [(0, 2), (2, 2), (3, 2), (4, 1)]


def test_short_items_are_whole_words():
    index = contamination.ItemIndex([(1, "art"), (2, "数学")])
    texts = ["a party", "art", "modern art", "art, again", "start", "他学数学吗", "arts"]
    assert [(text, item) for text, item, _, _ in index.search(texts)] == [(1, 1), (2, 1), (3, 1), (5, 2)]


def test_edit_distance_to_the_closest_part():
    rng = random.Random(3)

    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row, last = [i], row
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 20))
        assert contamination.fewest_edits(item, text) == plain(item, text)


#: Invented sentences for the test, a few words of each language in random order.
LANGUAGES = {
    "en": "the house and where this with thought water through which would",
    "de": "das haus und wo dieses mit gedanke wasser durch welches würde",
    "fr": "la maison et où ceci avec pensée eau à travers lequel serait",
}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(words.split(), k=12)), lang) for lang, words in LANGUAGES.items() for i in range(60)]
    model = languageid.fit(spark.createDataFrame([*rows, (1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    fresh = [(" ".join(rng.choices(words.split(), k=9)), lang) for lang, words in LANGUAGES.items() for _ in range(40)]
    fresh += [(None, "und"), ("", "und"), ("12 $$ 3", "und"), ("wasser " * 50_000, "de")]
    docs = spark.createDataFrame(fresh, "text string, lang string")
    got = docs.select("lang", languageid.language(docs, model).alias("f")).select("lang", "f.*").collect()
    assert [(r["lang"], r["lang_pred"]) for r in got if r["lang"] != r["lang_pred"]] == []
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = languageid.fit(docs.limit(0))
    assert nothing.languages == [] and languageid.score(nothing, ["text"])[0] == ["und"]


@pytest.mark.parametrize("resolution", [55, 1 << 21])
def test_base_scores_and_smoothed_scores(spark, monkeypatch, resolution):
    monkeypatch.setattr(ngrammodel, "RESOLUTION", resolution)  # at 55, some words are common and others are joined
    rng = random.Random(6)
    chain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]

    def text(n):
        at = rng.randrange(60)
        return " ".join(chain[(at := (at * 7 + 1) % 60 if rng.random() < 0.9 else rng.randrange(60))] for _ in range(n))

    train = [text(50) for _ in range(80)] + ["", "A a\tA"]
    tests = [(1, text(80)), (2, "Unknown words here"), (3, None), (3, None), (None, "a")]
    model = ngrammodel.train(spark.createDataFrame([(t,) for t in [*train, None]], "text string"))
    counts = {}
    for t in [*train, ""]:
        for w in [*t.lower().split(), None]:
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_distinct) == (total, distinct)
    got = ngrammodel.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert len(got) == len(tests)
    for r in got:
        tokens = [*(dict(tests)[r["doc_id"]] or "").lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(tokens)
        assert r["n_known"] == sum(w in counts for w in tokens)
    known = next(r for r in got if r["doc_id"] == 1)
    assert known["score"] > known["base_score"] * (0.5 if resolution > 55 else 1.2)


def test_rare_pairs_count_whatever_the_number_of_tokens(spark, monkeypatch):
    monkeypatch.setattr(ngrammodel, "RESOLUTION", 50)
    monkeypatch.setattr(ngrammodel, "PART_TOKENS", 100)
    monkeypatch.setattr(ngrammodel, "BLOCK_BYTES", 500)
    rare = [f"a{i} b{i}" for i in range(300)]
    model = ngrammodel.train(spark.createDataFrame([(t,) for t in [*rare, *["c d"] * 2000]], "text string"))
    assert len(model.filter.blocks) > 1
    asked = [*rare, *(f"a{i} b{i + 1}" for i in range(299))]
    got = ngrammodel.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    scores = [r["score"] for r in got.orderBy("doc_id").collect()]
    assert np.median(scores[:300]) > np.median(scores[300:]) + 1


def test_empty_tables(spark, workdir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngrammodel.score(none, ngrammodel.train(none)).count() == 0
    assert contamination.contaminated(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    tokenfiles.write_token_files(none, DEFINITION, f"{workdir}/none")
    assert tokenfiles.read_token_files(spark, f"{workdir}/none").count() == 0
