"""Exact deduplication, source mixing, sharding and the web archive against plain Python."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, mixing, sharding, warc

from .conftest import ODD


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


# --- exact deduplication -------------------------------------------------------------------------

def groups(rows):
    """(doc_id, keep_id, group_size) of every row, by comparing texts."""
    texts = defaultdict(list)
    for doc_id, text, _ in rows:
        texts[text or ""].append(doc_id)
    return Counter((i, max(ids), len(ids)) for ids in texts.values() for i in ids)


def marked(result):
    return Counter((r.doc_id, r.keep_id, r.group_size) for r in result)


def test_exact_copies(spark, odd_documents, tmp_path):
    path = str(tmp_path / "documents.parquet")
    odd_documents.repartition(3).write.parquet(path)
    result = exact_dedup.mark_copies(spark, path).collect()
    assert marked(result) == groups(ODD)
    assert sum(r.kept for r in result) == len({t or "" for _, t, _ in ODD})
    digests = {r.doc_id: r.text_sha256 for r in result}
    assert digests[7] == hashlib.sha256(ODD[7][1].encode()).hexdigest()


def test_exact_copies_continue_from_saved_state(spark, documents, tmp_path):
    path, state = str(tmp_path / "documents.parquet"), str(tmp_path / "state")
    first, second = [(1, "same", "a"), (2, "other", "a")], [(9, "same", "a"), (3, "new", "a")]
    documents(first).write.parquet(path)
    assert marked(exact_dedup.mark_copies(spark, path, state).collect()) == groups(first)
    documents(second).write.mode("append").parquet(path)
    assert marked(exact_dedup.mark_copies(spark, path, state).collect()) == groups(first + second)


def test_texts_with_one_digest_are_told_apart_by_their_bytes(spark, documents, tmp_path, monkeypatch):
    """Made up: a digest of the first letter only, so that different texts collide."""
    rows = [(1, "aa", "s"), (2, "ab", "s"), (3, "aa", "s"), (4, "b", "s"), (5, "ab", "s"), (6, "ac", "s")]
    digested = exact_dedup._digested
    monkeypatch.setattr(exact_dedup, "_digested",
                        lambda docs, bits: digested(docs, bits).withColumn("digest", F.substring("text", 1, 1)))
    path = str(tmp_path / "documents.parquet")
    documents(rows).write.parquet(path)
    result = exact_dedup.mark_copies(spark, path).collect()
    assert marked(result) == groups(rows)
    assert sum(r.kept for r in result) == 4


# --- source mixing -------------------------------------------------------------------------------

def targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut at the limits, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_sources = {}, sum(sizes.values()), set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if level * weight[s] >= most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_sources}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= above
    return target


@pytest.mark.parametrize("rows", [
    ODD, [(i, "w " * (i % 7), f"s{i % 4}") for i in range(200)],
    [(1, "one", "a"), (2, "w " * 900, "b"), (3, "w " * 90, "c"), (4, "", "d")]])
def test_mix_takes_exactly_the_targets(documents, rows):
    result = mixing.mix_sources(documents(rows)).collect()
    assert Counter(r.doc_id for r in result) == Counter(i for i, _, _ in rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += words(text)
    source = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for r in result:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets(sizes)[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets(sizes).items())


def test_mix_repeats_itself_and_takes_no_rows(documents, no_documents):
    rows = documents([(i, "a b c", "x" if i % 3 else "y") for i in range(100)])
    once, again = (sorted(mixing.mix_sources(rows.repartition(n)).collect()) for n in (2, 7))
    assert once == again
    assert mixing.mix_sources(no_documents).count() == 0


# --- shards --------------------------------------------------------------------------------------

def check_shards(result, rows):
    assert Counter(r.doc_id for r in result) == Counter(i for i, _, _ in rows)
    slots = defaultdict(list)
    for r in result:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard_of = defaultdict(set)
    by_id = {i: text or "" for i, text, _ in rows}
    for r in result:
        assert (r.size, r.text_crc32) == (len(by_id[r.doc_id].encode()) + 1, zlib.crc32(by_id[r.doc_id].encode()))
        shard_of[by_id[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())


def test_shards_of_odd_rows(odd_documents, no_documents):
    check_shards(sharding.shard_documents(odd_documents, leaves=4).collect(), ODD)
    assert sharding.shard_documents(no_documents, leaves=4).count() == 0


def test_shards_have_nearly_equal_bytes(documents):
    rows = [(i, f"{i} " + "w" * (i * 37 % 200), f"s{i % 3}") for i in range(2000)]
    result = sharding.shard_documents(documents(rows), target_bytes=sum(len(t) + 1 for _, t, _ in rows) // 8 + 1).collect()
    check_shards(result, rows)
    size = Counter()
    for r in result:
        size[r.shard] += r.size
    assert len(size) == 8
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 8


# --- web archive ---------------------------------------------------------------------------------

#: Made up: null and empty pages, copies, a repeated page, a line end in an address, non-ASCII text.
PAGES = [(1, "http://a", "<p>x</p>"), (2, "http://b", "<p>x</p>"), (3, None, None), (4, "http://d", ""),
         (5, "http://e\r\nX: y", "<p>ü😀</p>"), (5, "http://e\r\nX: y", "<p>ü😀</p>"), (6, "http://f", "<p>" * 50_000)]


def test_archive_gives_back_the_records(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, str(tmp_path))
    records = warc.read_archive(spark, str(tmp_path)).collect()
    html = {i: (text or "").encode() for i, _, text in PAGES}
    last = {text: i for i, text in sorted(html.items())}
    assert Counter(r.page_id for r in records) == Counter(i for i, _, _ in PAGES)
    for r in records:
        text = html[r.page_id]
        assert bytes(r.payload) == text and r.payload_bytes == len(text) and r.intact
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert body == (text if r.record_type == "response" else b"") + b"\r\n\r\n" and length == len(body) - 4
        assert b"\r\nX: y" not in head
        assert r.refers_to == (None if r.record_type == "response" else last[text])
    assert sum(r.record_type == "response" for r in records) == len(set(html.values()))
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == len(set(html.values()))


def test_archive_of_small_payloads_and_of_nothing(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"), least_bytes=9)
    types = {(r.page_id, r.record_type) for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {(1, "response"), (2, "response"), (3, "response"), (4, "response"), (5, "revisit")} <= types
    warc.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archive(spark, str(tmp_path / "b")).count() == 0


def test_archive_records_have_the_mandatory_fields(spark, tmp_path):
    """Records are dated, revisits name their profile, and the ids of two archives differ."""
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    ids = []
    for name in "ab":
        warc.write_archive(pages, str(tmp_path / name), captured_at=datetime(2024, 5, 6, 7, 8, 9))
        for r in warc.read_archive(spark, str(tmp_path / name)).collect():
            fields = dict(line.split(": ", 1) for line in bytes(r.record).decode().split("\r\n")[1:] if ": " in line)
            assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
            assert ("WARC-Profile" in fields) == (r.record_type == "revisit") == (r.page_id == 1)
            ids.append(UUID(fields["WARC-Record-ID"].strip("<>")))
    assert len(set(ids)) == 4 and {i.version for i in ids} == {3}
