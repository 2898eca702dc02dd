"""Related products against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from shelfwise.plans import search
from shelfwise.plans.catalog import serving


def exact(ids, vectors, available, k=10, rows=2000):
    """Per product its k best scores among the available others."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {}
    for low in range(0, len(ids), rows):
        scores = (1 + unit[low:low + rows] @ unit.T) / 2
        scores[:, ~available] = -1
        scores[np.arange(len(scores)), np.arange(low, low + len(scores))] = -1
        top = np.sort(np.partition(scores, -k, axis=1)[:, -k:], axis=1)[:, ::-1] if len(ids) > k else -np.sort(-scores)
        best |= {i: row[row >= 0] for i, row in zip(ids[low:low + rows], top)}
    return best


def recall(found, best):
    """Share of answers as good as the exact ones; every product must have as many."""
    scores = {}
    for r in found:
        assert r.id != r.related_id
        scores.setdefault(r.id, {})[r.rank] = r.vscore
    assert all(sorted(scores.get(i, {})) == list(range(1, len(b) + 1)) for i, b in best.items())
    return np.mean([np.mean([s >= b[-1] - 1e-9 for s in scores[i].values()]) for i, b in best.items() if len(b)])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_related_products_of_a_catalog(spark, data_root, tables):
    folder = str(data_root / tables)
    rows = [r for r in serving(spark, folder).select("id", "vec", "atp").collect() if r.vec and any(r.vec)]
    best = exact([r.id for r in rows], np.array([r.vec for r in rows], dtype=float),
                 np.array([r.atp == 1 for r in rows]))
    assert recall(search.related_products(spark, folder).collect(), best) == 1


def shuffled(found):
    """Bytes that the last step of a collected result wrote for its shuffles."""
    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        own = node.metrics().get("shuffleBytesWritten") if node.nodeName() == "Exchange" else None
        children = node.children()
        return (own.get().value() if own else 0) + sum(walk(children.apply(i)) for i in range(children.size()))
    return walk(found._jdf.queryExecution().executedPlan())
