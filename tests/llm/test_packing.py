import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salescope.llm import packing

SCHEMA = "doc_id bigint, text string, length string, ids string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def check(rows, texts, tokenizer_file, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for d, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[d] or "", add_special_tokens=False).ids, end_id]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    used = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
        used.append(at)
    return used


def test_round_trip_and_little_padding(spark, tokenizer_file):
    rng = random.Random(3)
    words = ["The", "river's", "Été", "naïve", "x9", "don't", "ﬁne", "<|endoftext|>", "…", "Wort Ende", "J̌x"]
    texts = dict(enumerate([None, "", " \n", "a", *(" ".join(rng.choices(words, k=int(rng.paretovariate(0.6) * 20) % 30000))
                                                    for _ in range(500))]))
    docs = spark.createDataFrame([(d, t, "clash", None) for d, t in texts.items()], SCHEMA).repartition(7)
    used = check(packing.pack(docs, tokenizer_file).collect(), texts, tokenizer_file)
    assert sum(packing.CAPACITY - u for u in used) < 0.01 * sum(used) + packing.CAPACITY


def test_cut_lengths_fill_their_class():
    for total in range(1, 9000):
        lengths = packing.cut_lengths(total)
        assert sum(lengths) == total
        assert all(packing.CAPACITY % n < 64 for n in lengths)


def test_repeated_rows_and_empty_table(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0
    rows = spark.createDataFrame([(1, "one two", "", "")] * 3 + [(None, "one two", "", "")], SCHEMA)
    got = packing.pack(rows, tokenizer_file).collect()
    assert sum(r["length"] for r in got) == 12 and len({(r["sequence_id"], r["offset"]) for r in got}) == 4
