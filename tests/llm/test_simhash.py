import random
from collections import Counter

import pytest
import xxhash

from salescope.llm import simhash

SCHEMA = "doc_id bigint, text string, bits string, _key string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    counts = Counter()
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        counts.update(b for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(shingles))


def plain_components(bits, links):
    root = {d: d for d in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in bits:
        for b in bits:
            if a < b and links(bits[a], bits[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: find(d) for d in bits}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"Wörd{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(n)] for n in (1, 2, 3, 40, 200, 900, 3000)]
    out = [None, "", " \n\t ", "a", "A", "a b", "x y z", "nul\x00l byte here"]
    for b in base:
        for _ in range(12):
            copy = list(b)
            if len(copy) > 30:
                for _ in range(rng.randrange(3)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(out)
    return dict(enumerate(out))


def test_matches_brute_force(spark, texts):
    rows = spark.createDataFrame([(d, t, "clash", None) for d, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r for r in simhash.simhash_groups(rows).collect()}
    bits = {d: plain_fingerprint(t) for d, t in texts.items()}
    assert {d: r["bits"] & (1 << 64) - 1 for d, r in got.items()} == bits
    expected = plain_components(bits, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {d: r["component_id"] for d, r in got.items()} == expected
    assert len(set(expected.values())) < len(set(bits.values())), "some links join different fingerprints"
    kept = [r["doc_id"] for r in simhash.one_of_each_group(rows).collect()]
    assert sorted(kept) == sorted(set(expected.values()))


def test_every_close_pair_is_connected(spark):
    rng = random.Random(8)
    bits = set()
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(25):  # chains of small steps, some of them too far
            bits.add(at)
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 9])):
                at ^= 1 << b
    signed = {b - (1 << 64) if b >> 63 else b: b for b in bits}
    rows = spark.createDataFrame([(b,) for b in signed], "bits bigint")
    links = [(signed[r["a"]], signed[r["b"]]) for r in simhash.near_fingerprints(rows).collect()]
    root = {b: b for b in bits}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        root[max(x, y)] = min(x, y)
    assert {b: find(b) for b in bits} == plain_components({b: b for b in bits}, lambda a, b: (a ^ b).bit_count() <= 3)


def test_empty_table_and_repeated_rows(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(3, "a b c d", None, None)] * 2 + [(None, "a b c d", None, None), (1, "zz", "", "")], SCHEMA)
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.simhash_groups(rows).collect()) == [
        (0, 3), (1, 1), (3, 3), (3, 3)]
    assert simhash.one_of_each_group(rows).columns == rows.columns


def test_large_groups_are_compared_in_blocks(spark):
    base = random.Random(2).getrandbits(62)
    bits = sorted({base ^ (1 << i) ^ (1 << j) for i in range(62) for j in range(62)})
    rows = spark.createDataFrame([(b,) for b in bits], "bits bigint")
    from salescope.llm.components import connected_components
    assert {r["component"] for r in connected_components(simhash.near_fingerprints(rows)).collect()} == {bits[0]}


def test_unique_texts_stay_where_ids_repeat(spark):
    a, b = "one two three four five six", "quite another text with other words"
    rows = [(3, a), (5, a), (5, b), (None, b)]
    got = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(3, a), (5, b), (None, b)], key=repr)


def test_groups_are_named_without_broadcasting_them(spark):
    # texts made up for the test
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "five six seven")], "doc_id bigint, text string")
    found = simhash.simhash_groups(docs)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
