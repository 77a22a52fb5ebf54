import math

import numpy as np
import pytest

from salescope.llm import cosine, search

SCHEMA = "vec_id bigint, embedding array<float>, label int, rep string, links string"


def sample(seed=4, groups=40):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(24)
        for _ in range(rng.integers(1, 30)):
            v = centre + rng.standard_normal(24) * rng.choice([0, 0.05, 0.12, 0.2])
            rows.append((v * rng.choice([1, 3])).astype(np.float32).tolist())
    rng.shuffle(rows)
    rows = [(i, v, int(i % 2) if i % 17 else None, "x", None) for i, v in enumerate(rows)]
    n, odd = len(rows), [None, [], [0.0] * 24, [1.0, None], [math.nan] * 24, [math.inf] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30, 2e-30]]
    return rows + [(n + i, v, 1, "", "") for i, v in enumerate(odd)]


def is_usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def test_links_match_brute_force(spark):
    rows = sample()
    good = [r for r in rows if is_usable(r[1]) and any(r[1]) and r[2] is not None]
    links = {r[0]: set() for r in rows}
    for a in good:
        for b in good:
            if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= 0.98:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    component = {}
    for start in sorted(links):
        todo = [start] if start not in component else []
        while todo:
            at = todo.pop()
            if at not in component:
                component[at] = start
                todo += links[at]
    got = {r["vec_id"]: r for r in cosine.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {d: r["n_links"] for d, r in got.items()} == {d: len(x) for d, x in links.items()}
    assert {d: r["component_id"] for d, r in got.items()} == component
    assert {d: r["kept"] for d, r in got.items()} == {d: c == d for d, c in component.items()}


def test_large_bucket_counts_each_pair_once(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (np.ones(8) + rng.standard_normal(8) * 1e-3).astype(np.float32).tolist(), 7, "", "") for i in range(2500)]
    rows += [(2500 + i, [1.0] * 8, 7, "", "") for i in range(500)]
    got = cosine.vector_groups(spark.createDataFrame(rows, SCHEMA)).select("n_links", "component_id").distinct().collect()
    assert [tuple(r) for r in got] == [(2999, 0)]


def test_nearest_match_brute_force(spark):
    rows = [r for r in sample(9) if is_usable(r[1])]
    ints = {r[0]: [math.floor(1024 * x) for x in r[1]] for r in rows}
    frame = spark.createDataFrame(list(ints.items()), "vec_id bigint, v array<bigint>").repartition(3)
    got = {}
    for r in search.top_k(frame, frame.where("vec_id % 5 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in (q for q in ints if q % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), d) for d, v in ints.items() if d != q and len(v) == len(ints[q]))
        assert got.get(q, []) == [(i + 1, d, -s) for i, (s, d) in enumerate(scores[:10])]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cosine.vector_groups(empty).count() == 0
    nothing = spark.createDataFrame([], "vec_id bigint, v array<bigint>")
    assert search.top_k(nothing, nothing, 3).count() == 0


def test_repeated_ids(spark):
    rows = [(1, [1.0, 0.0], 0, "", ""), (1, [1.0, 0.0], 0, "", ""), (2, [0.0, 1.0], 0, "", ""), (2, [1.0, 0.01], 0, "", ""), (None, None, None, "", "")]
    got = cosine.vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (2, 2, 1, False), (None, 0, None, True)], key=repr)
    frame = spark.createDataFrame([(1, [1, 0]), (1, [1, 0]), (2, [3, 0]), (2, [3, 0]), (3, [2, 0]), (4, None), (None, [9, 9])], "vec_id bigint, v array<bigint>")
    found = search.top_k(frame, frame.where("vec_id = 1"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 2)]
