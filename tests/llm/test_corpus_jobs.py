"""The corpus jobs and the pipeline as a whole, over a small folder with repeated rows and clashing columns.

All texts and chat turns are invented for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from tillroll.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, n_removed string, others string"
WORDS = "the sea was calm and a small boat came in with the tide while its crew sang of home and of long nights".split()
SHARED = "Every keeper of this light has written one line in the book, and none of them has ever said why they stayed so long."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)
    prose = lambda n: " ".join(draw.choices(WORDS, k=n)).capitalize() + "."
    texts = {i: "\n".join(prose(30) for _ in range(3)) for i in range(100)}
    texts |= {i: " ".join(draw.choices("BUY!!! $$$ ### NOW!!! &&&".split(), k=60)) for i in range(100, 130)}
    texts |= {200: None, 201: "", 202: f"{prose(40)} � {SHARED} ok", 203: f"{prose(40)} � é{SHARED}é � {prose(40)}", 204: texts[3], 205: "MIT License"}
    rows = [(i, t, "en", "made", len(t or ""), "a", "b", "c") for i, t in texts.items()]
    place = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in range(130)], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
    return str(place), texts


TEXT_JOBS = {
    queries.licences: ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    queries.piece_digests: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    queries.quality_scores: ["doc_id", "held_out", "score", "predicted"],
    queries.repeats_removed: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    queries.text_probabilities: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    queries.lines_deduplicated: ["doc_id", "n_lines", "n_removed", "text"],
    queries.near_duplicates: ["doc_id", "fingerprint", "component_id"],
    queries.rule_verdicts: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
}


@pytest.mark.parametrize("job", TEXT_JOBS, ids=lambda job: job.__name__)
def test_jobs_return_a_row_for_each_document(spark, folder, job):
    place, texts = folder
    rows = job(spark, place)
    assert rows.columns[: len(TEXT_JOBS[job])] == TEXT_JOBS[job]
    assert sorted(row["doc_id"] for row in rows.collect()) == sorted([*texts, 5])


def test_digests_are_those_of_the_texts(spark, folder):
    place, texts = folder
    decoded = {row["doc_id"]: row["decoded_sha256"] for row in queries.piece_digests(spark, place).collect()}
    assert decoded[205] == sha256(texts[205].encode()).hexdigest()
    kept = {row["doc_id"]: row for row in queries.repeats_removed(spark, place).collect()}
    assert kept[3]["kept_sha256"] == sha256(texts[3].encode()).hexdigest() and kept[204]["n_removed"] == len(texts[3])


def test_pipeline_stages(spark, folder):
    place, texts = folder
    docs = queries.table(spark, place, "documents")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, place)
    kept = {row["doc_id"] for row in good.collect()}
    assert kept >= set(range(100)) and not kept & set(range(100, 130))
    single = stages["near-duplicate removal"](spark, docs, place)
    assert {3, 204} & {row["doc_id"] for row in single.collect()} == {3}
    for name in ("line dedup", "repeated passage removal"):
        cut = stages[name](spark, docs, place)
        assert cut.columns == docs.columns
        rows = {row["doc_id"]: row for row in cut.collect()}
        assert len(rows) == len(texts) and all((r["n_lines"], r["n_removed"], r["others"]) == ("a", "b", "c") for r in rows.values())
        assert all(r["n_chars"] == len(r["text"]) for r in rows.values() if r["text"] is not None)
    # The passage goes with what is left of cut characters; the text's own replacement characters stay.
    assert SHARED not in rows[203]["text"] and rows[203]["text"].count("�") == 2


def test_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder[0]).collect()
    # Of a copy only the end of a document can be left, once its lines are gone.
    packed = {piece["doc_id"] for piece in pieces if piece["doc_tokens"] > 1}
    assert packed >= {0, 50, 202}
    assert not packed & {*range(100, 130), 204}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert queries.quality_scores(spark, str(tmp_path)).count() == 0
