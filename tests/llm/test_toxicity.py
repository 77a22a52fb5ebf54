import itertools
import os
import random

import numpy as np
import pytest

from salescope.llm import toxicity

SCHEMA = "doc_id bigint, text string, toxic int, score string, spans int"


def test_marginals_against_all_labelings():
    rng = np.random.default_rng(1)
    chain = toxicity.Chain(step=rng.normal(size=(2, 2)), start=rng.normal(size=2))
    odds, first = rng.normal(size=9) * 2, np.isin(np.arange(9), [0, 4, 5])
    toxic = np.zeros(9)
    total = 0.0
    for states in itertools.product((0, 1), repeat=9):
        score = sum(odds[t] * s + (chain.start[s] if first[t] else chain.step[states[t - 1], s]) for t, s in enumerate(states))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(states)
    assert chain.marginals(odds, first) == pytest.approx(toxic / total)
    assert len(chain.marginals(np.zeros(0), np.zeros(0, bool))) == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    caught = [r["predicted"] for r in rows if r["toxic"] == 1]
    spared = [1 - r["predicted"] for r in rows if r["toxic"] == 0]
    # a tenth of the labels contradicts the texts
    assert np.mean(caught) > 0.85 and np.mean(spared) > 0.98


def test_spans_and_odd_rows(spark):
    rng = random.Random(1)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(20) for j in range(20)]
    # grumblor and its forms are an insult made up for this test
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randrange(5, 60))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "grumblor" + rng.choice(["", "s", "ish", "en"]))
        rows.append((i, " ".join(words), int(i % 4 == 0), "", 1))
    odd = [(900, None, 1, "", 1), (901, "", 0, "", 1), (902, "… 12 !?", None, "", 1), (None, "wabx", 0, "", 1),
           (903, "Ein Ğ: GRUMBLORS grumblor, " + "waax " * 200_000, None, "", 1)]
    frame = spark.createDataFrame(rows + odd + odd[-1:], SCHEMA)
    scorer = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    got = toxicity.toxicity(frame, scorer).collect()
    assert len(got) == len(rows) + 6
    by = {r["doc_id"]: r for r in got}
    assert all((by[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert all(0 <= by[i]["score"] < 0.5 and not by[i]["spans"] for i in (900, 901, 902))
    text = odd[-1][1]
    assert [text[s["start"]:s["end"]] for s in by[903]["spans"]] == ["GRUMBLORS grumblor"]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    scorer = toxicity.train(empty, empty)
    assert toxicity.toxicity(empty, scorer).count() == 0
    one = spark.createDataFrame([(1, "text", None, "", 1)], SCHEMA)
    assert 0 <= toxicity.toxicity(one, toxicity.train(one, one)).first()["score"] <= 1
