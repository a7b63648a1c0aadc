"""Vector links equal a brute-force comparison of all pairs."""

import numpy as np

from factorlab.llm.vectors import near_vectors, windows


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    near = base[:20] + 0.2 * rng.standard_normal((20, 32))
    x = np.vstack([base, near, base[:3], base[:1] * 2]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies int")
    u = x.astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    linked = u @ u.T >= 0.9
    np.fill_diagonal(linked, False)
    for group_rows in (4096, 16):
        found = {r.vec_id: r for r in near_vectors(table, group_rows=group_rows).collect()}
        assert len(found) == len(rows)
        assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
        assert all(found[i].component_id <= min([i, *np.nonzero(linked[i])[0]]) for i in range(len(x)))
        assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert near_vectors(table.limit(0)).collect() == []


def test_windows_hold_exactly_the_rows_within_reach():
    at = np.random.default_rng(4).integers(0, 9, (3, 40)).astype(float)  # with ties
    rank, first, width = windows(at, 2.0)
    inside = rank[:, None, :] - first[:, :, None] < width[:, :, None]
    assert (inside == (np.abs(at[:, :, None] - at[:, None, :]) <= 2.0)).all()
