"""Token alignment against a comparison of all pairs of tokens of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from shelfwise.llm.tokenizer_alignment import align_documents
from shelfwise.llm.tokens import byte_of_character, split_at_blanks

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def token_spans(ids, tokens):
    end, spans = 0, []
    for i, token in zip(ids, tokens):
        spans.append((i, end, end + len(token)))
        end += len(token)
    return spans


def compare_all(texts):
    """Per text: its tokens, groups and links, found pair by pair; and the counts of all links."""
    a_tool = tokenizers.Tokenizer.from_file(FILES[0])
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte, found, counts = byte_of_character(), [], Counter()
    for text in texts:
        a_ids = a_tool.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b_tool.encode(text or "")
        a_bytes = [bytes(byte[c] for c in a_tool.id_to_token(i)) for i in a_ids]
        pieces = [b_tool.id_to_piece(i) for i in b_ids]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b_ids, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(None)
            continue
        a, b = token_spans(a_ids, a_bytes), token_spans(b_ids, b_bytes)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        groups, low = [], 0
        for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= cut) for side in (a, b)))
            low = cut
        found.append((len(a), len(b), groups, links))
    return found, counts


def expected_rows(texts):
    found, counts = compare_all(texts)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = []
    for item in found:
        n_a, n_b, groups, links = item or (0, 0, [], [])
        rows.append((n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links),
                     sum(counts[link] for link in links),
                     hashlib.sha256(";".join(groups).encode()).hexdigest() if item else ""))
    return rows


#: Made up: odd white space, control strings, the mark of blanks itself, and scripts without blanks.
TEXTS = [None, "", " ", "a", "  two  blanks \n\n and\tlines \n  ", "</s> <|endoftext|> <unk>", "a▁b plain",
         "中文 字符 😀\u0000 \x85 x\x1cy", "Straßenbahn naïveté unbelievably",
         "tail\n", "x 　 y\r\n z", "plain words plain words"]


@pytest.mark.parametrize("frequent", [1, 5, 1 << 18])
def test_same_as_comparing_all_tokens(spark, documents, frequent):
    draw = random.Random(8)
    made = ["".join(draw.choice("aeiou nrst\n.,é1") for _ in range(draw.randint(1, 200))) for _ in range(40)]
    texts = [*TEXTS, *made, made[0]]
    rows = documents([(i, text, "a") for i, text in enumerate(texts)])
    found = align_documents(rows, *FILES, frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected_rows(texts)


def test_odd_documents(spark, odd_documents, no_documents):
    found = align_documents(odd_documents, *FILES)
    assert found.count() == odd_documents.count()
    assert found.where("n_links < greatest(n_a, n_b) OR n_groups > least(n_a, n_b)").isEmpty()
    assert align_documents(no_documents, *FILES).count() == 0


def test_parts_of_a_text_begin_with_a_blank():
    for text in TEXTS:
        parts = split_at_blanks(f" {text}")
        assert "".join(parts) == f" {text}"
        assert all(part.startswith(" ") for part in parts)
