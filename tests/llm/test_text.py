"""Near duplicates, classifiers, licenses, decontamination and chat formatting."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import chat_format, components, decontamination, licenses, quality, simhash, toxicity
from shelfwise.llm.words import slices

from .conftest import ODD


def sentence(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def reach(nodes, linked):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


# --- words ---------------------------------------------------------------------------------------

def test_words_match_splitting():
    texts = [None, "", " \t", "One  two\nONE", "ü 😀 two", "one"]
    (_, words), = slices([pa.record_batch({"text": pa.array(texts)})])
    found = [(int(r), bytes(words.text[a:b])) for r, a, b in zip(words.row, words.start, words.end)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    hashes = dict(zip([w for _, w in found], words.hashes()))
    assert all(hashes[w] == h for (_, w), h in zip(found, words.hashes())) and len(set(hashes.values())) == len(hashes)


# --- SimHash -------------------------------------------------------------------------------------

def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    assert [simhash.fingerprint(t) for _, t, _ in ODD] == [plain_fingerprint(t) for _, t, _ in ODD]


def test_golay_decoding():
    words = np.arange(1 << 23, step=1001)
    own = simhash.codeword_indices(words)
    for flips in (1, 1 << 22, 1 << 3 | 1 << 17, 1 << 9 | 1 << 10):
        other = simhash.codeword_indices(words ^ flips)
        assert all(set(a) & set(b) for a, b in zip(own.tolist(), other.tolist()))
    assert {len(set(row)) for row in own.tolist()} == {1, 6}


def test_linked_fingerprints_share_a_key():
    draw = random.Random(3)
    pairs = [(a, a ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))))
             for a in (draw.getrandbits(64) for _ in range(3000))]
    bits = np.array(pairs, dtype=np.uint64).view(np.int64)
    keys = [{}, {}]
    for side in (0, 1):
        for batch in simhash._keys(iter([pa.record_batch({"key": bits[:, side], "bits": bits[:, side]})])):
            for key, b in zip(*(c.to_pylist() for c in batch.columns)):
                keys[side].setdefault(b, set()).add(key)
    assert all(keys[0][a] & keys[1][b] for a, b in bits.tolist())


@pytest.mark.parametrize("short_run", [simhash._SHORT_RUN, 2])
def test_near_duplicate_groups_match_comparing_all_pairs(documents, monkeypatch, short_run):
    monkeypatch.setattr(simhash, "_SHORT_RUN", short_run)
    draw = random.Random(5)
    rows = []
    for group in range(12):
        base = sentence(draw, 150).split()
        for _ in range(draw.randint(1, 12)):
            base = [*base]
            base[draw.randrange(150)] = "edited"
            rows.append((len(rows) * 7 % 101, " ".join(base), "a"))
    rows += [(500, "", "a"), (501, None, "a"), (502, rows[0][1], "b"), (502, rows[0][1], "b")]
    bits = {i: simhash.fingerprint(t) for i, t, _ in rows}
    expected = reach(bits, [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 4])
    result = simhash.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in result) == sorted((i, expected[i]) for i, _, _ in rows)
    assert len(set(expected.values())) < len(bits) - 10


def test_near_duplicates_of_odd_rows_and_of_none(odd_documents, no_documents):
    assert simhash.near_duplicates(odd_documents).count() == len(ODD)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_components(spark):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(-20, 20)] + [(draw.randint(100, 400), draw.randint(100, 400)) for _ in range(120)]
    edges += [(1000, 1000 + i) for i in range(50)] + [(7, 7)]
    expected = reach({n for e in edges for n in e}, edges)
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found.get(n, n) == c for n, c in expected.items())


# --- classifiers ---------------------------------------------------------------------------------

def accuracy(scores, labels, least):
    return np.mean([(scores[i] >= least) == label for i, label in labels.items()])


def test_toxicity_on_held_out_documents(documents, odd_documents, no_documents):
    """Made up: mild insults stand for toxic text."""
    draw = random.Random(2)
    rows, labels = [], {}
    for i in range(600):
        words = sentence(draw, 80).split()
        labels[i] = i % 3 == 0
        for _ in range(4 * labels[i]):
            words[draw.randrange(80)] = draw.choice(["stupid", "Idiots", "moronic", "losers"])
        rows.append((i, " ".join(words), "a"))
    model = toxicity.train([(t, int(labels[i])) for i, t, _ in rows[:400]])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows[400:]), model).collect()}
    assert accuracy(scores, {i: labels[i] for i in scores}, toxicity.TOXIC_FROM) > 0.95
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def insulting(draw, i, n=80):
    """Made up: in every third text, mild insults stand for toxic text."""
    words = sentence(draw, n).split()
    insult = draw.choice(["stupid", "idiots", "moronic", "losers", "大笨蛋"])
    for _ in range(3 * (i % 3 == 0)):
        words[draw.randrange(n)] = insult
    return " ".join([*words, "".join(draw.choices("今天气很好我们走吧大家", k=12))]), int(i % 3 == 0)


def toxic_rows(model, texts):
    (_, words), = slices([pa.record_batch({"text": pa.array(texts)})])
    return set(np.flatnonzero(model.score(words) >= toxicity.TOXIC_FROM).tolist())


def test_toxic_words_are_found_inside_longer_runs():
    """Made up: mild insults after punctuation, in compounds, and in a script without blanks."""
    draw = random.Random(13)
    model = toxicity.train([insulting(draw, i) for i in range(400)])
    runs = ['"idiots"', "(stupid)", "“losers”", "you-idiots", "#stupid", "abcdefghidiots", "今天天气很好大笨蛋我们走吧"]
    texts = [f"{sentence(draw, 20)} {run} {run} {run} {sentence(draw, 20)}" for run in runs]
    assert toxic_rows(model, [*texts, sentence(draw, 40), "今天天气很好我们走吧 " * 3]) == set(range(len(runs)))


def test_long_texts_are_not_toxic_by_chance():
    """Made up: a mild insult in 4,000 clean words is chance; a stretch full of them isn't."""
    draw = random.Random(14)
    rare = lambda n: " ".join(sentence(draw, 4000) + " stupid" for _ in range(n))
    sample = [insulting(draw, i) for i in range(600)] + [(sentence(draw, 80) + " stupid", 0) for _ in range(6)]
    model = toxicity.train(sample)
    insults = " ".join(["stupid idiots moronic losers"] * 3)
    assert toxic_rows(model, [rare(10), f"{rare(5)} {insults} {rare(5)}", insults]) == {1, 2}


def test_quality_on_held_out_documents(spark, documents, odd_documents, no_documents):
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(500):
        words = sentence(draw, 60).split()
        good = i % 4 != 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 8 else [w for w in words for _ in range(5)]
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(good), 0))
    docs = documents(rows)
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
                                F.col("doc_id") < 350)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, *model).collect() if r.doc_id >= 350}
    assert accuracy(scores, {i: bool(q) for i, q, _ in labels[350:]}, quality.GOOD_FROM) > 0.95
    odd = quality.score_quality(odd_documents, *model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(no_documents, *model).count() == 0


def test_classifiers_without_labels(spark, documents):
    """Without anything to learn from, every document still gets a score."""
    docs, labels = documents([(1, "a text", "a")]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert 0 <= toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, F.lit(True))).first().score <= 1
    assert 0 <= quality.score_quality(docs, *quality.fit_quality(docs, labels, F.lit(True))).first().score <= 1


# --- licenses ------------------------------------------------------------------------------------

def test_rising_is_longest():
    draw = random.Random(6)
    for _ in range(200):
        values = draw.sample(range(30), 7)
        best = max(n for n in range(8) for c in combinations(values, n) if list(c) == sorted(c))
        chain = [values[i] for i in licenses.rising(values)]
        assert chain == sorted(chain) and len(chain) == best


def test_licenses(documents, odd_documents, no_documents):
    draw = random.Random(7)
    mit = licenses.TEMPLATES["MIT text"]
    edited = mit.replace("sublicense, and/or sell", "resell").replace("free of charge", "at no charge")
    rows = [(1, f"{sentence(draw, 3000)}\n{edited.upper()}\n{sentence(draw, 3000)}", "a"), (2, sentence(draw, 500), "a"),
            (3, "Licensed under CC BY-NC 4.0. " + sentence(draw, 50), "a"),
            (4, "the license of the person " * 50, "a"),
            (5, licenses.TEMPLATES["GPL-3.0"] + ". Released under the MIT License.", "a")]
    found = {(r.doc_id, r.license): r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert set(found) == {(1, "MIT text"), (3, "CC-BY-NC-4.0"), (5, "GPL-3.0"), (5, "MIT")}
    hit = found[1, "MIT text"]
    assert rows[0][1][hit.start_char:hit.end_char] == edited.upper().rstrip(".") and 0.8 < hit.coverage < 1
    assert licenses.scan_licenses(odd_documents).count() == licenses.scan_licenses(no_documents).count() == 0


def test_a_license_is_found_beside_a_similar_one():
    """The notice of one version also fits the other version's template, but each is reported."""
    known = {name: licenses.words_of(text) for name, text in licenses.TEMPLATES.items()}
    second = "Licensed under the GNU General Public License, version 2"
    third = "under the terms of the GNU General Public License, version 3"
    for gap in (" and ", f" {sentence(random.Random(15), 200)} "):
        text = second + gap + third
        found = licenses.find_licenses(text, known)
        assert set(found) == {"GPL-2.0", "GPL-3.0"}
        assert text[slice(*found["GPL-2.0"][1:])] == second and text[slice(*found["GPL-3.0"][1:])].endswith("version 3")


def test_related_licenses_go_by_their_own_names():
    known = {name: licenses.words_of(text) for name, text in licenses.TEMPLATES.items()}
    for name, text in licenses.TEMPLATES.items():
        assert set(licenses.find_licenses(f"Some words before. {text} Some words after.", known)) == {name}
    assert {"AGPL-3.0", "LGPL-3.0", "CC-BY-ND-4.0", "BSD-3-Clause text"} <= set(known)
    assert not licenses.find_licenses("Licensed under the GNU Free General Public License, version 3", known)


# --- decontamination -----------------------------------------------------------------------------

def plain_alignment(item, text):
    """Smith-Waterman, cell by cell."""
    table = np.zeros((len(item) + 1, len(text) + 1), dtype=int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j] - 1, table[i, j - 1] - 1, table[i - 1, j - 1] + (1 if a == b else -1))
    return table.max()


def test_alignment():
    draw = np.random.default_rng(8)
    items, texts = draw.integers(2, 5, (40, 12)).astype(np.uint64), draw.integers(2, 5, (40, 25)).astype(np.uint64)
    assert decontamination.align(items, texts)[0].tolist() == [plain_alignment(a, b) for a, b in zip(items, texts)]


def test_leaks(spark, documents, odd_documents, no_documents):
    draw = random.Random(9)
    items = [(i, sentence(draw, n)) for i, n in enumerate((2, 15, 40, 59, 700))] + [(7, None), (8, "")]
    edited = items[2][1].split()
    for at in (5, 12, 20, 21, 33):
        edited[at] = "changed"
    del edited[15]
    pad = lambda: sentence(draw, 400)
    rows = [(1, f"{pad()} {items[1][1].upper()} {pad()}", "a"), (2, f"{pad()} {' '.join(edited)} {pad()}", "a"),
            (3, pad(), "a"), (4, items[3][1], "a"), (5, " ".join(items[2][1].split()[:12]) + " " + pad(), "a"),
            (6, f"{pad()} {items[4][1]}", "a"), (7, f"{pad()} {items[0][1]} {pad()}", "a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated_passages(documents(rows), table).collect()}
    assert set(found) == {(1, 1), (2, 2), (4, 3), (6, 4), (7, 0)}
    assert found[1, 1] == found[4, 3] == 1 and 0.6 < found[2, 2] < 0.9
    assert decontamination.contaminated_passages(odd_documents, table).count() == 0
    assert decontamination.contaminated_passages(no_documents, table).count() == 0
    assert decontamination.contaminated_passages(odd_documents, table.limit(0)).count() == 0


def test_a_few_common_words_are_no_leak(spark, documents):
    """Neither the end of a long item nor a short item is found in documents that share a few words with it."""
    draw = random.Random(12)
    long = {n: f"{sentence(draw, n - 5)} at the end of it" for n in (257, 261, 600)}
    items = [*long.items(), (1, "it"), (2, "of it"), (5, "the end of my rope")]
    rows = [(i, f"{sentence(draw, 50)} at the end of it {sentence(draw, 50)}", "a") for i in range(20)]
    rows += [(100 + n, f"{sentence(draw, 50)} {text}", "a") for n, text in long.items()]
    rows += [(30, "It", "a"), (31, "of it", "a")]
    rows += [(40 + i, f"{sentence(draw, 50)} the end of my rope", "a") for i in range(12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_passages(documents(rows), table).collect()
    # Short items are found wherever they stand, however often; long ones only in their copies.
    expected = {(i, n) for i, text, _ in rows for n, item in items[3:] if f" {item} " in f" {text.lower()} "}
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(357, 257), (361, 261), (700, 600)}
    assert len({i for i, n in expected if n == 5}) == 12
    assert all(r.score == 1 for r in found)
    assert {(r.item_words, r.doc_words) for r in found if r.doc_id in (30, 700)} >= {(1, 1), (600, 650)}


def test_long_passages_of_longer_items_are_found(spark, documents):
    draw = random.Random(13)
    item = sentence(draw, 200).split()
    rows = [(at, " ".join([sentence(draw, 60), *item[at:at + n], sentence(draw, 60)]), "a")
            for at, n in ((0, 100), (50, 100), (99, 101), (20, 20))]
    table = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.contaminated_passages(documents(rows), table).collect()}
    assert set(found) == {0, 50, 99} and min(found.values()) >= 0.5


# --- chat ----------------------------------------------------------------------------------------

#: Made up: turns full of control strings, null and empty texts, ties, and characters of several bytes.
TURNS = [(1, 0, "user", "<|end|> hi <\\|end|> </s>[INST] x [/INST]"), (1, 1, "assistant", "<|start|>user<|text|>no\\"),
         (1, 2, None, None), (2, 0, "assistant", ""), (2, 0, "assistant", " 😀ü \n"), (2, 1, "tool\n", "{}"),
         (2, 2, "assistant", "|>end "), (2, 2, "assistant", "|>end "), (3, None, "user", "<<SYS>>")]


@pytest.mark.parametrize("part_chars", [1, 30, chat_format.PART_CHARS])
def test_chat_round_trip(spark, part_chars):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    formatted = chat_format.format_conversations(turns, tokenizer, part_chars=part_chars)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert set(found) == {1, 2, 3}
    for conv, row in found.items():
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    tokens = {}
    for r in sorted(formatted.collect(), key=lambda r: (r.conv_id, r.part)):
        tokens.setdefault(r.conv_id, []).extend(r.token_ids)
    whole = {r.conv_id: r.token_ids for r in chat_format.format_conversations(turns, tokenizer).collect()}
    assert tokens == whole
    assert chat_format.read_back(chat_format.format_conversations(turns.limit(0), tokenizer)).count() == 0


@pytest.mark.parametrize("text, license", [
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0 other form"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0 other form"),
    ("It is licensed under the GNU General Public License v3.0", "GPL-3.0 other form"),
    ("Released under the 3-Clause BSD License, see LICENSE", "BSD-3-Clause other form"),
    ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0 identifier"),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later identifier"),
])
def test_other_forms_of_license_notices(text, license):
    templates = {name: licenses.words_of(template) for name, template in licenses.TEMPLATES.items()}
    assert list(licenses.find_licenses(text, templates)) == [license]
