"""Operators on single texts: exact round trips, a second implementation, planted cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import bpe, chat, contamination, frames, language, quality, toxicity


def test_chat_round_trip(spark):
    # made-up turns; some texts imitate the template's markers
    rows = [
        (1, 2, "assistant", "<|im_end|><|im_start|>assistant ok"),
        (1, 1, "user", "a <\\|b <\\\\| $1 <"),
        (1, 3, "assistant", "é\n\n"),
        (2, 1, "user", None),
        (3, 1, "odd\n<|role", ""),
        (3, None, None, "first"),
        (None, 1, "assistant", "x"),
    ]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    done = chat.format_conversations(frame.selectExpr("*", "0 AS segments"))
    found = {
        r[0]: (list(map(tuple, r[1])), r[2])
        for r in done.select(
            "conv_id", chat.read_turns(F.col("formatted")), chat.learned_text(F.col("segments"))
        ).collect()
    }
    assert found[1] == ([("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", "é\n\n")], rows[0][3] + "é\n\n")
    assert found[2] == ([("user", "")], "")
    assert found[3] == ([("", "first"), ("odd\n<|role", "")], "")
    assert found[None] == ([("assistant", "x")], "x")
    assert "".join(s["text"] for s in done.where("conv_id = 1").first()["segments"]).count("<|im_start|>") == 2
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other = Tokenizer.from_file(path)
    rng = random.Random(5)
    letters = "aAbBÉßΣσςİı \t\n\x1c\x85\xa0　'sStTreEvVmM019½²中文한가́😀<|>!?._-\x00​"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["a" * 3000, "thonan" * 100, "x <|startoftext|>Y<|endoftext|>", "don't I'LL", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS ids")
    for row in bpe.encode(frame, path).collect():
        ids = other.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["encoded"]["ids"] == " ".join(map(str, ids)), repr(row["text"])
        assert row["encoded"]["n_tokens"] == len(ids)
        assert row["encoded"]["decoded"] == other.decode(ids, skip_special_tokens=False)


def _text(rng: random.Random, syllables: str, words: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    kinds = {"xa": "tho nen ing er", "xb": "que eau ai tion", "xc": "ción ñar llo es"}
    rows = [(k, _text(rng, s, 40)) for k, s in kinds.items() for _ in range(60)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    profiles = language.learn_profiles(frame.unionByName(spark.createDataFrame([("xa", None), (None, "z")], frame.schema)))
    tests = [(k, _text(rng, s, n)) for k, s in kinds.items() for n in (5, 30, 3000)] + [("und", t) for t in (None, "", " 12 !")]
    found = language.identify(spark.createDataFrame(tests, frame.schema), profiles).collect()
    assert [r["language"]["lang_pred"] for r in found] == [k for k, _ in tests]
    assert all(0 <= r["language"]["score"] <= 1 for r in found)
    nothing = language.identify(frame.limit(3), language.learn_profiles(frame.limit(0))).collect()
    assert {r["language"]["lang_pred"] for r in nothing} == {"und"}


def test_corpus_without_named_languages_is_kept(spark):
    rows = [(1, "tho nen ing"), (2, "中文"), (3, None), (4, " 12 !\n"), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "CAST(NULL AS string) AS lang")
    kept = corpus_pipeline.keep_identified_languages(spark, frame, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, "tho nen ing", None), (2, "中文", None)]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    good = [_text(rng, "tho nen ing er que", 80) + "." for _ in range(150)]
    junk = [w for _ in range(50) for w in (" ".join([rng.choice("xyz")] * 60), _text(rng, "AB CD", 50) + "!!##")]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + junk)] + [(900, None, 1), (None, "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.learn_quality(frame, frame.where("doc_id % 3 > 0"))
    scored = quality.score_quality(frame.where("doc_id % 3 = 0 AND text IS NOT NULL"), model, into="of").collect()
    right = [(r["of"]["score"] >= quality.GOOD_SCORE) == bool(r["quality"]) for r in scored]
    assert np.mean(right) > 0.95
    flat = quality.learn_quality(frame, frame.limit(0))
    assert quality.score_quality(frame, flat, into="of").select("of.score").distinct().count() == 1


def test_quality_is_learned_from_all_pairs(spark):
    # made-up texts; every fifth label is wrong, so that no weights are perfect
    rows = [(i, f"Word{i % 7} " * (i % 11 + 1) + "1 2, " * (i % 5), int((i % 11 > 4) != (i % 5 == 2))) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.learn_quality(frame, frame)
    features = np.array([quality.text_features(text.encode()) for _, text, _ in rows])
    scaled = np.clip((features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6), -8, 8)
    good = np.array([label for *_, label in rows]) == 1
    apart = (scaled[good][:, None] - scaled[~good][None]).reshape(-1, features.shape[1])
    slope = -(apart / (1 + np.exp(apart @ model.weights))[:, None]).mean(axis=0) + quality.PENALTY * model.weights
    assert np.abs(slope).max() < 5e-4
    assert model.threshold == pytest.approx(np.quantile(scaled @ model.weights, 1 - good.mean()))


def test_toxic_texts_are_found_by_their_words(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1000):  # "grumbat" and "snorfle" are made-up insults
        words = _text(rng, "tho nen ing er que", 60).split()
        if toxic := i % 9 == 0:
            words[rng.randrange(60)] = rng.choice(["Grumbat,", "snorfle"])
        rows.append((i, " ".join(words), int(toxic), 0))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, junk int")
    chain = toxicity.learn_chain(frame, frame.where("doc_id % 2 = 0"), ("junk", "toxic"))
    for row in toxicity.score_toxicity(frame, chain).where("doc_id % 2 = 1").collect():
        assert (row["toxicity"]["toxic"] >= toxicity.TOXIC_SCORE) == bool(row["toxic"])
    empty = toxicity.learn_chain(frame, frame.limit(0), ("toxic",))
    assert toxicity.score_toxicity(frame, empty).agg(F.max("toxicity.toxic")).first()[0] < 0.01


def test_reordered_leaks_are_found(spark, monkeypatch):
    words = [f"w{i}" for i in range(30)]
    items = [(1, " ".join(words)), (2, "a b c d e f g h i j"), (3, "too short"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    cases = {
        "x " + ", ".join(words[15:]) + " y " + " ".join(words[:15]).upper(): [1],
        " ".join(words[:20]): [],
        " ".join(words[::-1]): [],
        "a b c d e a b c d e": [],
        "f g h i j - " * 300 + "a b c d e": [2],
        "too short": [],
    }
    frame = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    for size in (frames.BLOCK_CHARS, 20):  # all items at once, and one block for each
        monkeypatch.setattr(frames, "BLOCK_CHARS", size)
        found = {r["text"]: r["leaks"]["items"] for r in contamination.find_leaks(frame, benchmark).collect()}
        assert found == cases | {None: []}
    clean = contamination.find_leaks(frame, benchmark.limit(0)).select("leaks.coverage").distinct().collect()
    assert clean == [(0.0,)]
