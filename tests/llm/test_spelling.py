"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from shelfwise.llm.spelling import near_words, spelling_variants, text_words


def edits(word: str, letters: str) -> set[str]:
    """All words one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + c + b for a, b in cuts for c in letters}) - {word}


def compare_all(counts: Counter, letters: str) -> dict:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[v], v) for v in edits(word, letters) if v in counts)
        best = near[0] if near and -near[0][0] >= 5 * n else None
        forms[word] = best and best[1]
        rows[word] = [best and best[1], None, n, len(near), best and -best[0]]
    for word, row in rows.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    return {word: tuple(row) for word, row in rows.items()}


def test_same_as_comparing_all_pairs(spark):
    draw = random.Random(5)
    letters = "abé"
    counts = Counter()
    while len(counts) < 250:
        word = "".join(draw.choice(letters) for _ in range(draw.randint(6, 8)))
        counts[word] = draw.choice([5, 5, 6, 25, 30, 150, 800])
    words = [(w,) for w, n in counts.items() for _ in range(n)] + [("aaaaaaé",)] * 4 * ("aaaaaaé" not in counts)
    words += [(None,), ("",), ("abab",)] + [("short",)] * 9
    table = spark.createDataFrame(words, "word string").selectExpr("word", "1 AS n", "'x' AS before", "2 AS form")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    expected = compare_all(counts, letters)
    assert found == expected
    assert any(form and root != form for form, root, *_ in expected.values())
    assert spelling_variants(table.limit(0)).count() == 0


def test_each_pair_of_near_words_once(spark):
    words = spark.createDataFrame([("aabb", 1), ("abb", 2), ("aab", 3), ("ab", 4), ("acbb", 5), ("bbaa", 6)],
                                  "word string, n long")
    found = [(r.word, r.near) for r in near_words(words).collect()]
    one_way = {("aabb", "abb"), ("aabb", "aab"), ("aabb", "acbb"), ("abb", "aab"), ("abb", "ab"), ("aab", "ab"),
               ("acbb", "abb")}
    assert sorted(found) == sorted(one_way | {(b, a) for a, b in one_way})


def test_words_of_odd_texts(odd_documents, documents):
    assert text_words(odd_documents).where("length(word) < 6").isEmpty()
    rows = documents([(1, "ÉCOLEÉ École-Straßen'STRASSEN x1234567 naïveté", "a"), (2, None, "a")])
    assert [r.word for r in text_words(rows).collect()] == ["ÉcoleÉ", "straßen", "strassen", "naïveté"]
