import random
from collections import defaultdict

import pytest

from salescope.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, part string"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while True:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= over


def docs_of(spark, seed):
    rng = random.Random(seed)
    sources = ["b"] * 50 + ["a", "Z", "é", "", None, "tiny", "𝒳", "ﬀ"]
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 8 % 3000)), rng.choice(sources), "x", None) for i in range(3000)]
    rows += [(9000, None, "b", "", ""), (9001, "", "empty", "", ""), (9002, " \t\n", None, "", "")]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_meet_their_targets(spark, seed):
    rows, docs = docs_of(spark, seed)
    got = {r["doc_id"]: r for r in mixing.take(mixing._sized(docs)).collect()}
    assert len(got) == len(rows)
    sizes, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, text, source, *_ in rows:
        size = len((text or "").split())
        assert got[doc_id]["size"] == size and 0 <= got[doc_id]["copies"] <= 3
        sizes[source] += size
        largest[source] = max(largest[source], size)
        taken[source] += size * got[doc_id]["copies"]
    targets = plain_targets(sizes)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for doc_id, _, source, *_ in rows:
        assert got[doc_id]["source_size"] == sizes[source]
        assert got[doc_id]["target"] == pytest.approx(targets[source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1e-6
    again = {r["doc_id"]: r["copies"] for r in mixing.take(mixing._sized(docs.repartition(5))).collect()}
    assert again == {d: r["copies"] for d, r in got.items()}


def test_every_document_keeps_its_expected_share(spark):
    rows = spark.createDataFrame([(i, "s" if i % 2 else "t", 5 + i % 7) for i in range(40)], "doc_id bigint, source string, size bigint")
    total, runs = defaultdict(float), 12
    for seed in range(runs):
        for r in mixing.take(rows, weights=(3, 2), seed=1000 * seed).collect():
            total[r["doc_id"]] += r["copies"] / (r["target"] / r["source_size"])
    assert all(0.1 < t / runs < 2 for t in total.values())
    assert sum(total.values()) / runs / 40 == pytest.approx(1, abs=0.05)


def test_mixed_rows_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.take(mixing._sized(empty)).count() == 0 and mixing.mixed(empty).count() == 0
    _, docs = docs_of(spark, 3)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    by_row = docs.withColumn("doc_id", mixing._row())
    copies = {r["doc_id"]: r["copies"] for r in mixing.take(mixing._sized(by_row)).collect() if r["copies"]}
    assert {r["row"]: r["count"] for r in mix.groupBy(mixing._row().alias("row")).count().collect()} == copies


def test_rows_without_or_with_repeated_ids_are_mixed_one_by_one(spark):
    rows = [(None if i % 3 else 7, f"word{i} " * 10, "a", "x") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies string")
    assert sorted(map(tuple, mixing.mixed(frame).collect()), key=repr) == sorted(rows, key=repr)
