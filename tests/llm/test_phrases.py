import random
import re
from collections import Counter

import numpy as np
import pytest

from clicktally.llm import phrases as ph


def by_hand(rows, longest, min_count, k):
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    chosen = {p: a for p, a in found.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in chosen.items():
        inside = lambda p: p[0] == lang and len(p) - 1 > len(words) and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
        if any(inside(p) and 100 * b >= 50 * a for p, b in chosen.items()):
            continue
        cuts = [(found[(lang, *words[:i])], found[(lang, *words[i:])]) for i in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), i, l, r) for i, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(words), a, l, r, totals[lang], score))
    out.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    ranks = Counter()
    result = []
    for row in out:
        ranks[row[0]] += 1
        if ranks[row[0]] <= k:
            result.append((row[0], ranks[row[0]], *row[1:]))
    return result


@pytest.mark.parametrize(("longest", "k"), [(3, 2000), (4, 7), (2, 50)])
def test_phrases_are_those_counted_by_hand(spark, longest, k, monkeypatch):
    rng = random.Random(longest)
    words = ["a", "B", "b", "é", "x y", "\x1c", "new", "york", "city", "1", "zz", "퟿"]
    sets = ["new York city", "b a b", "zz zz zz", "é 1"]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("de", "zz " * 30_000)]
    for _ in range(500):
        text = "".join(rng.choice([*words, *sets]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "?!"]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    rows += rows[-3:]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, n int").repartition(5)
    got = [tuple(r) for r in ph.set_phrases(df, longest=longest, k=k).orderBy("lang", "rank").collect()]
    assert got == by_hand(rows, longest, 10, k)


def test_empty_and_short_tables_have_no_phrases(spark):
    df = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert ph.set_phrases(df).count() == 0 and ph.set_phrases(df.limit(0)).count() == 0


def test_automaton_gives_back_its_phrases_and_shares_equal_ends():
    rng = np.random.default_rng(3)
    phrases, counts = ph.sum_equal(rng.integers(0, 9, (3000, 3)).astype(np.uint64), rng.integers(1, 3, 3000))
    words, found = ph.PhraseAutomaton.build(phrases, counts).phrases(3)
    assert (words == phrases).all() and (found == counts).all()
    alike = np.array([(a, b, c) for a in range(50) for b in (1, 2) for c in (3, 4)], np.uint64)
    automaton = ph.PhraseAutomaton.build(alike, np.ones(len(alike), np.int64))
    assert len(automaton.first) - 1 == 4 and len(automaton.word) == 2 + 2 + 50
