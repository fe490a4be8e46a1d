"""End-to-end tests from raw documents to tokens, on a corpus with injected defects."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from landfall.llm.bpe import BytePairCodec
from landfall.llm.jobs import RANK_FILE
from landfall.llm.pretokens import resolve_vocabulary_path
from landfall.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    words,
)
from tests.support.tables import assert_same_rows, named_rows


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = random_text("passage", 60)
    clean = {i: random_text(i, 100) for i in range(30)} | {
        30: f"{random_text(30, 70)} ({passage})",
        31: random_text(31, 20_000),
    }
    overlapping = {40: f"{random_text(40, 70)} [{passage}]"}
    duplicates = {41: clean[1], 42: replace_words(clean[2], 50)}
    low_quality = {
        50: random_text(50, 100).replace(" ", "### "),
        **dict(enumerate(EDGE_CASE_TEXTS, 51)),
    }
    rows = [
        (doc_id, text, "en", [None, "web"][doc_id % 2])
        for doc_id, text in (clean | overlapping | duplicates | low_quality).items()
    ]
    input_df = documents(spark, [*rows, rows[0]]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == input_df.dtypes for output in outputs[:-1])
    filtered, doc_deduped, passage_deduped, mixed = map(named_rows, outputs[1:-1])

    assert {row.doc_id for row in filtered} == {*clean, *overlapping, *duplicates}
    assert sorted(row.doc_id for row in doc_deduped) == [*clean, *overlapping]
    assert {row.doc_id: row.text for row in passage_deduped} == clean | {
        40: f"{random_text(40, 70)} []"
    }
    assert all(row.n_chars == len(row.text) for row in passage_deduped + mixed)
    total_words = sum(len(words(row.text)) for row in passage_deduped)
    words_by_source = Counter()
    for row in mixed:
        words_by_source[row.source] += len(words(row.text))
    null_source_cap = 3 * sum(
        len(words(row.text)) for row in passage_deduped if row.source is None
    )
    assert words_by_source == {
        None: null_source_cap,
        "web": total_words - null_source_cap,
    }
    decoded = (
        BytePairCodec(spark, resolve_vocabulary_path(RANK_FILE))
        .decode("token_ids")
        .cast("string")
    )
    assert_same_rows(
        outputs[-1].select("doc_id", decoded), [(row.doc_id, row.text) for row in mixed]
    )


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
