import os
import random

import numpy as np
import pytest

from salescope.llm import language

SCHEMA = "doc_id bigint, text string, lang string, lang_pred string, `odd name` int"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = language.document_languages(spark, folder)
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang", "n_chars")
    rows = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    right = [r["lang"] == r["lang_pred"] for r in rows]
    assert np.mean(right) > 0.97
    assert np.mean([r["lang_accepted"] for r in rows]) > 0.999


def test_probabilities_sum_to_one():
    texts = {"a": ["abra cadabra abba"], "b": ["bello bella balla"]}
    models = language.Models({name: language._count(own) for name, own in texts.items()})
    known = sorted(set("abra cadabra abba bello bella balla"))
    for context in ("  a", "abr", "zzz", "ba "):
        grams = np.array([[ord(c) for c in context + k] for k in known], np.uint32)
        total = np.exp(models.log_probabilities(grams)).sum(axis=0)
        assert np.all(total <= 1.001) and np.all(total > 0.5)  # the rest is for unseen letters


def test_rejects_strange_texts_and_keeps_neighbours_apart(spark):
    rng = random.Random(1)
    words = {"x": ["alma", "körte", "szilva", "dió"], "y": ["omena", "päärynä", "luumu", "kirsikka"]}
    rows = [(i, " ".join(rng.choices(words[name], k=rng.randrange(3, 60))), name, None, 1)
            for i, name in enumerate(["x", "y"] * 200)]
    odd = [(900, None, "x", "", 2), (901, "", None, "", 2), (902, "12 !? …", "y", "", 2), (903, "яблоко груша слива вишня " * 9, None, "", 2)]
    frame = spark.createDataFrame(rows + odd + odd[:1], SCHEMA)
    models = language.train(frame)
    found = language.identify(frame, models)
    assert found.columns == ["doc_id", "text", "lang", "odd name", "lang_pred", "lang_score", "lang_accepted"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[r[0]]["lang_pred"] == r[2] and got[r[0]]["lang_accepted"] for r in rows)
    assert [got[d]["lang_pred"] for d in (900, 901, 902)] == ["und"] * 3
    assert not any(got[d]["lang_accepted"] for d in range(900, 904))
    alone = models.predict([rows[7][1]])
    assert alone[1][0] == pytest.approx(got[7]["lang_score"])


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language.identify(empty, language.train(empty)).count() == 0
    rows = spark.createDataFrame([(1, "text", None, "", 1)], SCHEMA)
    assert language.identify(rows, language.train(rows)).first()["lang_pred"] == "und"
