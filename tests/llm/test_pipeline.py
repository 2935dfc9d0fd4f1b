"""All stages of the corpus pipeline on small made-up documents with odd rows among them."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = [f"{a} {b} lies in the old town near the river" for a in ("bread", "glass", "stone") for b in ("market", "harbour", "garden")]


def _documents(spark, rows, parts=2):
    full = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
    # names that the stages use for columns of their own
    return spark.createDataFrame(full, COLUMNS).selectExpr("*", "doc_id AS lines", "1 AS leaks", "2 AS row").repartition(parts)


def _left(frame):
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


@pytest.mark.parametrize("stage", [pipeline.keep_identified_languages, pipeline.drop_repeated_lines, pipeline.keep_one_of_near_duplicates])
def test_stages_keep_columns_and_accept_empty_tables(spark, stage):
    documents = _documents(spark, [(1, PROSE[0])])
    assert stage(spark, documents, "").columns == documents.columns
    assert stage(spark, documents.limit(0), "").count() == 0


def test_repeated_lines_go_and_so_do_emptied_documents(spark):
    rows = [(1, "one line\nanother line"), (2, "one line"), (3, "new\none line"), (4, ""), (5, None), (None, "one line")]
    found = pipeline.drop_repeated_lines(spark, _documents(spark, rows), "")
    assert _left(found) == sorted([rows[0], (3, "new"), *rows[3:]], key=str)
    assert {r["doc_id"]: r["n_chars"] for r in found.collect()}[3] == 3


def test_lines_near_an_earlier_one_go_wherever_they_differ(spark):
    words = [f"word{i}" for i in range(20)]
    changed = ["a", "b", *words[2:18], "c", "d"]
    rows = [(1, " ".join(words)), (2, f"{' '.join(changed)}\nnew"), (3, " ".join(["e", *changed[1:3], "f", *changed[4:]]))]
    found = pipeline.drop_repeated_lines(spark, _documents(spark, rows), "")
    assert _left(found) == [rows[0], (2, "new")]


@pytest.mark.parametrize("parts", [1, 5])
def test_smallest_id_of_near_duplicates_stays(spark, parts):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(9, long), (4, long), (7, f"{long} end"), (None, long), (4, long), (2, "something else entirely"), (5, None), (6, "")]
    found = pipeline.keep_one_of_near_duplicates(spark, _documents(spark, rows, parts), "")
    assert _left(found) == sorted([(4, long), (2, "something else entirely"), (5, None)], key=str)


def test_leaks_go_and_tokens_are_numbers(spark, tmp_path):
    item = "which of these seven rivers flows north through the ancient capital city"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"before {item} after"), (2, PROSE[1]), (3, None), (2, PROSE[1])]
    documents = _documents(spark, rows)
    clean = pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path))
    assert clean.columns == documents.columns and _left(clean) == sorted(rows[1:], key=str)
    assert pipeline.drop_benchmark_leaks(spark, documents.limit(0), str(tmp_path)).count() == 0
    tokens = {r["doc_id"]: r for r in pipeline.encode_tokens(spark, clean, str(tmp_path)).collect()}
    assert tokens[3]["n_tokens"] == 0 and tokens[2]["n_tokens"] == len(tokens[2]["token_ids"].split()) > 8


def test_the_whole_run(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*enumerate(PROSE), (50, "1234 !"), (51, None), (52, PROSE[0])]
    _documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert 0 in kept and not kept & {50, 51, 52}
