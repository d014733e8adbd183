"""Groups of near-copies against brute force on small made-up vectors."""

import numpy as np
import pytest

from photospark.llm import vectors
from photospark.llm.vectors import vector_groups


def brute_force(rows, least=0.98):
    ids, labels, values = zip(*rows)
    good = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) and la is not None
            for v, la in zip(values, labels)]
    unit = np.array([np.array(v) / np.linalg.norm(v) if g else np.zeros(16) for v, g in zip(values, good)])
    same = np.array([[a == b for b in labels] for a in labels])
    link = (unit @ unit.T >= least) & same
    np.fill_diagonal(link, False)
    out = {}
    for start in sorted(range(len(ids)), key=lambda i: ids[i]):
        if ids[start] in out:
            continue
        group, todo = {start}, [start]
        while todo:
            new = set(np.flatnonzero(link[todo.pop()])) - group
            group |= new
            todo += new
        for i in group:
            out[ids[i]] = (int(link[i].sum()), ids[start])
    return out


@pytest.mark.parametrize("tile", [2048, 60])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(3)), rng.normal(size=16).tolist()) for i in range(0, 1500, 5)]
    base = rng.normal(size=16)
    rows += [(i, 1, (base + rng.normal(size=16) * rng.choice([0.02, 0.1, 0.15])).tolist()) for i in range(2, 1500, 5)]
    rows += [(i, 1, base.tolist()) for i in range(2001, 2201)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(3000 + i, 1, v) for i, v in enumerate(odd)] + [(3100, None, base.tolist()), (3101, None, base.tolist())]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(df).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    found, all_ = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in got)
    assert found >= 0.97 * all_
    assert sum(got[i][1] == want[i][1] for i in got) >= 0.99 * len(got)
    assert vector_groups(df.limit(0)).count() == 0
