"""Group the spelling variants of the words of a corpus.

Words are compared through their permuterm rotations: the rotations of the word with an end
mark.  When a word is turned so that an edited character comes last, everything before that
character is the same in both spellings.  So variants stand next to each other once all
rotations are sorted by what comes before their last character, and no pairs of words without
a common rotation are ever looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"
PAIRS = "word string, n long, near string, near_n long"


def text_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(doc_id, word) for each longest run of Latin letters with at least ``min_length`` of them.

    Only A-Z become lower case.  A null text has no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}+"), F.lit(0))
    # Translating is slow, and few words need it.
    lowered = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", lowered.alias("word"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual spelling of every word, from one row of ``words`` per occurrence.

    Words of at least ``min_length`` characters that occur ``min_count`` times take part.  Two
    are near when one inserted, deleted or replaced character tells them apart.  A word's
    ``form`` is the most frequent word near it (of equal ones the first in code-point order) if
    that is at least ``ratio`` times as frequent, else null.  ``root`` is the end of the chain of
    forms, the word itself if it has none.

    Returns word, form, root, n, n_near and form_n.  Null words and other columns are ignored;
    words may hold any characters but the end mark ``$``; no rows give no rows.
    """
    counted = keep(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "word_counts")
    # The least of (-n, word) is the most frequent word, and the first one among equals.
    best = (near_words(counted).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = keep(counted.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "word_forms")
    roots = last_forms(formed.where("form IS NOT NULL").select("word", "form"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all distinct words one edit apart, each pair in both directions.

    A word of L characters has a rotation ending in each of them, sorted by the L others
    (``before``), and its whole rotations, sorted by all of it.  Words with the same ``before``
    differ in one character; a whole rotation there is the word without that character.
    Each group has at most as many words as there are letters.
    """
    turned = counted.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    end = f"concat(substring(word, at + 1), '{END}', substring(word, 1, %s)) AS before"
    whole = turned.selectExpr("word", "n", end % "at", "true AS whole", "true AS first")
    # Leaving out either of two equal neighbours gives the same word: only the first counts.
    ending = turned.where("at > 0").selectExpr(
        "word", "n", end % "at - 1", "false AS whole",
        "at = 1 OR substring(word, at, 1) != substring(word, at - 1, 1) AS first")
    return (ending.unionByName(whole).repartition("before").sortWithinPartitions("before", "word")
            .mapInArrow(_scan, PAIRS))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words within each run of equal ``before``."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        before = rows["before"].combine_chunks().dictionary_encode().indices.to_numpy()
        # The last run may go on in the next batch.
        end = int(np.searchsorted(before, before[-1])) if len(before) else 0
        held = rows.slice(end).to_batches()[0] if rows.num_rows else None
        yield from _pairs(rows.slice(0, end), before[:end])
    if held is not None:
        yield from _pairs(pa.Table.from_batches([held]), np.zeros(held.num_rows, dtype=np.int64))


def _pairs(rows: pa.Table, before: np.ndarray) -> Iterator[pa.RecordBatch]:
    whole, first = (rows[c].to_numpy().astype(bool) for c in ("whole", "first"))
    for gap in range(1, len(before)):
        left = np.flatnonzero(before[gap:] == before[:-gap])
        if not len(left):
            return
        right = left + gap
        near = np.where(whole[left] | whole[right], first[left] & first[right], True)
        one, other = rows.take(left[near]), rows.take(right[near])
        for a, b in ((one, other), (other, one)):
            for batch in pa.table([a["word"], a["n"], b["word"], b["n"]], ["word", "n", "near", "near_n"]).to_batches():
                yield batch


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each ``word`` ends.

    Each step doubles the part of the chain that has been followed.  Chains are short, as each
    form is several times as frequent as the one before.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = keep(roots.join(beyond, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots
