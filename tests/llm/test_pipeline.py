"""Tests that each corpus pipeline stage feeds its output to the next. The corpus and its toxic term are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tallymart.session import stash
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import frame

LABELS_SCHEMA = "doc_id long, toxic int"
FOOTER = "\nAll rights reserved."


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output rows for a corpus of toxic documents (0-29), clean ones (30-99) and edge cases."""
    texts = [
        " ".join(generate_words(seed, 120) + ["blork"] * 3 * (seed < 30)) + FOOTER
        for seed in range(100)
    ]
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    # Use different line breaks so that line deduplication does not remove the near-duplicate.
    near_duplicate = replace_random_words(generate_words(40, 120), 0, 1)
    rows += [
        (
            100,
            " ".join(near_duplicate[:60]) + "\n" + " ".join(near_duplicate[60:]),
            "a",
        ),
        (101, rows[41][1], "a"),
    ]
    rows += [
        (102, None, "a"),
        (103, "", None),
        (None, "no id", "a"),
        (105, " ".join(generate_words(105, 20_000)), "c"),
    ]
    rows += [(104, "repeated row", "b")] * 2
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    frame(
        spark, LABELS_SCHEMA, [(seed, int(seed < 30)) for seed in range(100)]
    ).write.parquet(f"{corpus_dir}/labels.parquet")

    docs_df = with_conflicting_columns(documents(spark, rows))
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stash(stage(spark, docs_df, corpus_dir), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(outputs):
    assert len({tuple(rows[0].asDict()) for rows in list(outputs.values())[:-1]}) == 1


def test_each_filter_removes_only_expected_documents(outputs):
    stage_ids = [
        ids(outputs[name])
        for name in ("input", "toxicity", "line_dedup", "minhash_near_dedup")
    ]
    assert [
        sorted(before - after) for before, after in zip(stage_ids, stage_ids[1:])
    ] == [list(range(30)), [101], [100, 104]]
    assert [
        row.doc_id for row in outputs["line_dedup"] if FOOTER in (row.text or "")
    ] == [30]


def test_filtered_corpus_is_reweighted_and_fully_tokenized(outputs):
    before, after = (
        Counter(row.source for row in outputs[name] for _ in words_of(row.text))
        for name in ("minhash_near_dedup", "source_mixing")
    )
    assert after.total() == before.total()
    assert (after["a"], after["b"]) == (3 * before["a"], 3 * before["b"])
    assert ids(outputs["sentencepiece"]) == ids(outputs["source_mixing"])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    frame(spark, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
