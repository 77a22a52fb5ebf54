import random
from collections import Counter

import pytest

from salescope.llm import passages

SCHEMA = "doc_id bigint, text string, row string, start string"


def plain(texts, window):
    data = {d: (t or "").encode() for d, t in texts}
    starts = Counter(b[i:i + window] for b in data.values() for i in range(len(b) - window + 1))
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if starts[b[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        runs = [(i > 0 and gone[i - 1]) == 0 and g == 1 for i, g in enumerate(gone)]
        out[d] = (len(b), bytes(x for x, g in zip(b, gone) if not g), sum(runs))
    return out


@pytest.mark.parametrize("seed,shared", [(1, 3), (2, 60)])
def test_matches_brute_force(spark, seed, shared):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common = [text(rng.randrange(350, 1200)) for _ in range(4)]
    texts = [None, "", "short", "x" * 399, "y" * 401, "z" * 3000, "\0" * 900]
    for _ in range(shared):
        whole = text(rng.randrange(900)) + rng.choice(common) + text(rng.randrange(900))
        texts += [whole] * rng.choice([1, 1, 2])
        at = rng.randrange(len(whole))
        texts.append(whole[:at] + "#" + whole[at + 1:])
    part = common[0][:380]  # an end shared by some, a start by others
    texts += [text(50) + common[0][100:] + text(9), part + text(300), common[1] + common[1], common[2] * 3]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in passages.without_repeats(frame).collect()}
    assert got == plain(rows, 400)


def test_large_groups_agree_with_small_ones():
    rng = random.Random(6)
    before = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(90)]
    after = [b"core" + bytes(rng.choices(b"ab", k=rng.randrange(8, 17))) for _ in range(90)]
    found = passages.recurring(before, after, 20)
    for i in range(90):
        for d in range(found.shape[1]):
            same = [j for j in range(90) if len(before[j]) >= d <= len(before[i]) and len(after[j]) >= 20 - d <= len(after[i])
                    and before[j][:d] == before[i][:d] and after[j][:20 - d] == after[i][:20 - d]]
            assert found[i, d] == (len(same) > 1)


def test_repeated_rows_and_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "q" * 10 + "w" * 395, "", "")] * 2 + [(None, "e" * 500, "", "")], SCHEMA)
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in passages.without_repeats(rows).collect()) == [(0, 0), (1, 0), (1, 0)]
