"""Packed sequences hold every token once; neighbours are found as by comparing all documents."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from shelfwise.llm.packing import Index, neighbour_order, pack_documents, sequence_lengths
from shelfwise.llm.tokens import byte_level_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(rows, pieces, window=1024):
    """Every document's ids are covered without gaps or overlaps, and so is every sequence."""
    tokenizer = tokenizers.Tokenizer.from_file(FILE)
    expected = defaultdict(list)
    for doc_id, text, *_ in rows:
        expected[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(expected)
    for doc_id, copies in expected.items():
        own = by_doc[doc_id]
        assert sum(p.length for p in own) == sum(map(len, copies))
        if len(copies) == 1:
            ids = copies[0]
            ends = 0
            for p in sorted(own, key=lambda p: p.start):
                part = np.array(ids[p.start:p.start + p.length], dtype="<u4")
                assert (p.start, p.doc_tokens, p.ids_crc32) == (ends, len(ids), zlib.crc32(part))
                ends += p.length
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == window or end < window and end & (end - 1) == 0


def test_every_token_has_one_place(spark, documents, odd_documents, no_documents):
    draw = random.Random(3)
    topics = [[f"{t}{draw.randrange(1000)}" for _ in range(30)] for t in ("alpha", "beta", "gamma")]
    rows = [(i, " ".join(draw.choices(topics[i % 3], k=draw.randint(1, 400))), "a") for i in range(300)]
    rows += [(1000, "x" * 3000 + " <|endoftext|> <|endoftext|>", "a"), (1001, None, "a"), (1002, "", "a")]
    check_sequences(rows, pack_documents(documents(rows), FILE, shard_tokens=20_000).collect())
    odd = [(r.doc_id, r.text) for r in odd_documents.collect()]
    check_sequences(odd, pack_documents(odd_documents, FILE).collect())
    check_sequences([(None, "one"), (None, "one")], pack_documents(documents([(None, "one", "a")] * 2), FILE).collect())
    assert pack_documents(no_documents, FILE).count() == 0


def test_scores_are_bm25():
    draw = random.Random(4)
    docs = [np.array([min(int(draw.expovariate(0.1)), 60) for _ in range(draw.randint(1, 50))]) for _ in range(40)]
    index, mean = Index(docs), sum(map(len, docs)) / len(docs)
    for query in docs[:10]:
        scores = []
        for doc in docs:
            counts, total = Counter(doc.tolist()), 0.0
            for token in set(query.tolist()) & set(counts):
                df = sum(token in d for d in docs)
                tf = counts[token]
                total += (math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * tf * 2.2
                          / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean)))
            scores.append(total)
        assert index.scores(query) == pytest.approx(scores)


def test_related_documents_share_windows():
    docs = [np.arange(10) + 100 * (i % 4) for i in range(20)]
    order = neighbour_order(docs, 50)
    assert sorted(order) == list(range(20))
    assert [len({i % 4 for i in order[k:k + 5]}) for k in range(0, 20, 5)] == [1, 1, 1, 1]
    assert sequence_lengths(2 * 64 + 13, 64) == [64, 64, 8, 4, 1]


def test_encoder_gives_the_ids_of_the_tokenizers_library():
    with open(FILE, encoding="utf-8") as file:
        encoder = byte_level_encoder(file.read())
    tokenizer = tokenizers.Tokenizer.from_file(FILE)
    texts = ["", " ", "  a  b \n\n c\t", "it's I'LL 12345 ½ 中文 😀\u0000\x1c\x85 x　 y", "a<|endoftext|> b <|endoftext|>"]
    texts += [f"a {chr(c)}b{chr(c)} 1{chr(c)}" for c in range(0x3000)]
    for text in texts:
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
