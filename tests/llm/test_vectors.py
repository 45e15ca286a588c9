"""Vector operators against brute force. All vectors are random."""

import numpy as np

from clickcredit.llm import vector_duplicates, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows_with_odd_ones(n=1500, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 12)).astype(np.float32)
    for i in range(0, n // 3, 3):  # near copies in groups, and exact ones
        points[i + 1] = points[i // 60 * 60] + rng.normal(size=12) * 0.03
        points[i + 2] = points[i]
    rows = [(i, p.tolist(), int(i % 4)) for i, p in enumerate(points)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0], []]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)]
    rows += [(n + 20 + i, points[5].tolist(), None) for i in range(2)]
    return rows, points


def test_search_finds_the_true_neighbours(spark):
    rows, points = rows_with_odd_ones()
    found = {}
    for r in vector_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    usable = [(i, np.array(v, float)) for i, v, _ in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    ids, stack = np.array([i for i, _ in usable]), np.stack([v for _, v in usable])
    hits = 0
    assert set(found) == {i for i in ids if i % 20 == 0}
    for query, own in found.items():
        scores = (stack * stack[ids == query]).sum(axis=1)
        others = ids != query
        best = ids[others][np.lexsort([ids[others], -scores[others]])[:20]]
        assert sorted(own) == list(range(1, 21))
        ordered = [own[k] for k in range(1, 21)]
        assert ordered == sorted(ordered, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in ordered)
        hits += len(set(best) & {i for i, _ in ordered})
    assert hits / (20 * len(found)) >= 0.9


def test_search_among_few_rows_returns_them_all(spark):
    rows = [(i, [1.0, float(i)], None) for i in range(4)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id = 0").collect()
    assert [(r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2), (3, 3)]
    assert vector_search.nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 16)  # lists reach over several blocks
    rows, points = rows_with_odd_ones()
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    label = np.arange(len(points)) % 4
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(points))
    while True:
        low = np.minimum(component, np.where(linked, component, len(points)).min(axis=1))
        if (low == component).all():
            break
        component = low
    assert linked.sum() > 100
    for i in range(len(points)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= len(points))


def test_each_length_is_compared_by_itself_and_repeated_rows_count_once(spark):
    """Two lengths, equally valid; every third row is there twice, and one id has a second vector."""
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=3 + i % 5 // 4) for i in range(60)}
    for i in range(0, 50, 10):
        vectors[i + 5] = vectors[i] * 2
    rows = [(i, v.tolist(), 1) for i, v in vectors.items()]
    rows += rows[::3] + [(1, [9e9] * 3, 1), (None, [1.0] * 3, 1), (None, [1.0] * 3, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    found = {}
    for r in vector_search.nearest_vectors(table, "vec_id % 2 = 0", k=70).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert set(found) == set(range(0, 60, 2))
    for query, own in found.items():
        others = [i for i in vectors if i != query and len(vectors[i]) == len(vectors[query])]
        ranked = sorted(others, key=lambda i: (-(vectors[i] * vectors[query]).sum(), i))
        assert sorted(own) == list(enumerate(ranked, 1))

    def linked(a, b):
        same = len(vectors[a]) == len(vectors[b]) and a != b
        return same and vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= 0.98

    rows = vector_duplicates.near_duplicate_vectors(table).collect()
    assert len(rows) == 61
    assert {r.vec_id: r.n_links for r in rows} == {i: sum(linked(i, j) for j in vectors) for i in vectors} | {None: 0}
    assert sum(r.n_links > 0 for r in rows) >= 10


def test_no_vectors_no_links(spark):
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = vector_duplicates.near_duplicate_vectors(spark.createDataFrame([(3, None, 1)], SCHEMA)).collect()
    assert [tuple(r) for r in lone] == [(3, 0, 3, True)]
