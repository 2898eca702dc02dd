"""The corpus pipeline on documents with planted cases, and its stages on odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

from .conftest import ODD
from .test_text import sentence


@pytest.fixture
def corpus(spark, documents, tmp_path):
    """Made up: clean documents, mild insults as toxic text, a copy in other case, and a benchmark passage."""
    draw = random.Random(11)
    clean = [sentence(draw, 90) for _ in range(240)]
    rows = [(i, text, "a") for i, text in enumerate(clean)]
    for i in range(120):
        insults = " ".join(draw.choices(["stupid", "idiots", "moronic", "losers"], k=6))
        rows.append((1000 + i, f"{sentence(draw, 50)} {insults} {sentence(draw, 40)}", "a"))
    question = sentence(draw, 30)
    rows += [(2000, clean[7].upper(), "a"), (2001, f"{sentence(draw, 60)} {question}", "a")]
    labels = [(i, 1, int(1000 <= i < 2000)) for i, _, _ in rows]
    tables = {"documents": documents(rows), "benchmark": spark.createDataFrame([(1, question)], "item_id long, text string"),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_planted_documents_go_and_clean_ones_stay(spark, corpus):
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()) == list(range(240))


def test_stages_take_odd_rows_and_none(spark, corpus, documents, no_documents):
    odd = documents([*ODD, (None, "a text without an id", "a")])
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, odd, corpus)
        assert kept.count() > 0, name
        assert stage(spark, no_documents, corpus).count() == 0, name
        if name != "shards":
            assert kept.columns == odd.columns, name


def test_rows_without_or_with_the_same_id_are_judged_one_by_one(spark, corpus, documents):
    """Made up: a clean, a leaked and a copied text share one id or have none."""
    leak = spark.read.parquet(f"{corpus}/benchmark.parquet").first().text
    clean = sentence(random.Random(5), 60)
    rows = documents([(i, text, "a") for i in (None, 7) for text in (clean + f" {i}", leak)] + [(9, clean + " None", "a")])
    kept = corpus_pipeline.without_benchmark_leaks(spark, rows, corpus)
    assert sorted(r.text for r in kept.collect()) == sorted([clean + " None", clean + " 7", clean + " None"])
    once = corpus_pipeline.without_near_duplicates(spark, rows.where("text LIKE '%None'"), corpus).collect()
    assert [r.doc_id for r in once] == [9]
