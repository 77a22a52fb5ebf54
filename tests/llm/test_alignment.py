import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from salescope.llm import alignment

SCHEMA = "doc_id bigint, text string, row string, links int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_FILE), os.path.join(folder, alignment.PIECE_FILE)


def brute_force(texts, files):
    """Counts and checksums by comparing every byte position of both tokenizations."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    decoder = alignment.ByteTokenizer(files[0]).tokens
    found, total = [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        own_b = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        own_a = [decoder[i] for i in a]
        data = (" " + (text or "")).encode()
        if not text or b"".join(own_a) != data or b"".join(own_b) != data:
            found.append(None)
            continue
        closed_a, closed_b, groups, links = {}, {}, [], []
        for closed, ids, parts in ((closed_a, a, own_a), (closed_b, b, own_b)):
            at = 0
            for i, part in zip(ids, parts):
                at += len(part)
                closed[at] = i
        left, right = [], []
        for at in range(len(data) + 1):
            left += [closed_a[at]] if at in closed_a else []
            right += [closed_b[at]] if at in closed_b else []
            if at in closed_a and at in closed_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((closed_a[at], closed_b[at]))
                left, right = [], []
        total.update(links)
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    return [(0,) * 6 + ("",) if own is None else
            (own[0], own[1], len(own[2]), len(own[3]), sum(total[x] == best[x[1]] for x in own[3]), sum(total[x] for x in own[3]),
             hashlib.sha256(";".join(own[2]).encode()).hexdigest()) for own in found]


def test_against_every_byte(spark, files):
    rng = random.Random(2)
    words = ["The", "river's", "Été", "naïve", "x9", "don't", "ﬁne", "<|endoftext|>", "<s>", "…", "\n", "\t", "  ", "漢字かな", "🙂", "1234", " "]
    texts = [None, "", " ", "a", "\x00b", "low▁line", *("".join(rng.choice(words) + rng.choice([" ", " ", ""]) for _ in range(rng.randrange(1, 60))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in alignment.alignments(docs, *files).collect()}
    want = brute_force(texts, files)
    assert [got[i] for i in range(len(texts))] == want
    assert sum(row[0] > 0 for row in want) > 200


def test_repeated_rows_and_empty_table(spark, files):
    assert alignment.alignments(spark.createDataFrame([], SCHEMA), *files).count() == 0
    rows = spark.createDataFrame([(1, "one two", "", 0)] * 3 + [(None, "one two", "", 0), (1, "three", "", 0)], SCHEMA)
    got = sorted((r["n_links"], r["count_sum"]) for r in alignment.alignments(rows, *files).collect())
    assert got == [(1, 1)] + [(2, 8)] * 4
