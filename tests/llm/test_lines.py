import random

from salescope.llm import lines

SCHEMA = "doc_id bigint, text string, line string, row string, n_chars bigint"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts):
    seen, equal, out = [], set(), {}
    for d, text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            if not line.strip() or line not in equal and (len(words) < 5 or not any(one_edit(words, s) for s in seen)):
                kept.append(line)
            equal.add(line)
            if len(words) >= 5:
                seen.append(words)
        out[d] = None if text is None else "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(11)
    words = ["a", "b", "the", "naïve", "x.", ""]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 4, 5, 6, 7, 12, 40]))] for _ in range(60)]
    texts = [None, "", "\n\n", "one two three four five"]
    for _ in range(120):
        out = []
        for _ in range(rng.randrange(1, 7)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(line) + 1)
                rng.choice([lambda: line.insert(at, "new"), lambda: line.__delitem__(slice(at, at + 1)),
                            lambda: line.__setitem__(slice(at, at + 1), [rng.choice(words)])])()
            out.append(" ".join(line))
        texts.append("\n".join(out))
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(d, t, "x", None, 0) for d, t in rows], SCHEMA).repartition(5)
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(frame).collect()}
    expected = plain(rows)
    assert {d: r["text"] for d, r in got.items()} == expected
    assert sum(r["n_near"] for r in got.values()) > 20 and sum(r["n_equal"] for r in got.values()) > 20
    reduced = lines.distinct_lines(frame)
    assert reduced.columns == frame.columns
    assert {r["doc_id"]: r["text"] for r in reduced.collect()} == {d: r["text"] for d, r in got.items()}


def test_repeated_rows_and_empty_table(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f", "", "", 1)] * 2 + [(None, "a b c d e g\nz", "", "", 1)], SCHEMA)
    assert lines.distinct_lines(rows).count() == 3


def test_short_lines_and_scripts_without_spaces(spark):
    texts = ["All rights reserved.\n\nNo. 1\n \n版权所有，保留一切权利。\nสงวนลิขสิทธิ์ทั้งหมด", "All rights reserved.\n\nNo. 2\n \n版权所有，保留一切权力。\nสงวนลิขสิทธิ์ทั้งหมด",
             "All rights granted.\n今天 Python 很好\n版权没有，放弃一切权利。"]
    frame = spark.createDataFrame([(d, t, "", "", 0) for d, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(frame).collect()}
    assert [got[d]["text"] for d in range(3)] == [texts[0], "\nNo. 2\n ", texts[2]]
    assert (got[1]["n_equal"], got[1]["n_near"]) == (2, 1)


def test_same_word_pairs_in_other_numbers(spark):
    rows = ["x x x x y y", "x x y y y y", "x x y y y y z", "p q r x y y"]
    frame = spark.createDataFrame([(d, t, "", "", 0) for d, t in enumerate(rows)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(frame).collect()}
    assert got == {0: rows[0], 1: rows[1], 2: "", 3: rows[3]}
