"""Tests for token counting and for applying signed deltas to the totals exactly once."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tallymart.llm.corpus import get_tokenizer_path
from tallymart.llm.token_counts import (
    Tokenizer,
    TokenCountStore,
    count_tokens,
    deleted,
    inserted,
    compute_count_deltas,
)
from tallymart.sources.files import Files
from tests.llm.support import (
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import Stopped, frame, sorted_lines, stop_at


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenCountStore(spark, str(tmp_path / "ledger [1]"))


def make_token_counts_df(spark, rows):
    return frame(
        spark,
        "source string, lang string, tokenizer string, n_tokens long, n_bytes long",
        rows,
    )


def test_counts_full_text_of_every_row_with_every_tokenizer(spark):
    rows = [
        (1, "Hello, wörld <|endoftext|>", "a"),
        (2, None, "a"),
        (3, "", None),
        (None, "no id", "a"),
    ]
    rows += [(4, "twice", "b")] * 2 + [(5, " ".join(generate_words(0, 20_000)), "b")]
    file_names = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
    tokenizers = [
        Tokenizer.words(),
        *[Tokenizer.from_file(get_tokenizer_path(name)) for name in file_names],
    ]
    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizers
    ).collect()
    word_counts, sentencepiece_counts, tiktoken_counts, json_counts = (
        Counter(
            (row.doc_id, row.source, row.n_bytes, row.n_tokens)
            for row in actual
            if row.tokenizer == tokenizer.version
        )
        for tokenizer in tokenizers
    )

    def compute_expected_counts(tokenize):
        return Counter(
            (doc_id, source, len((text or "").encode()), len(tokenize(text or "")))
            for doc_id, text, source in rows
        )

    assert word_counts == compute_expected_counts(words_of)
    assert sentencepiece_counts == compute_expected_counts(
        SentencePieceProcessor(model_file=get_tokenizer_path(file_names[0])).encode
    )
    # The .tiktoken and .json files store the same vocabulary for different libraries.
    assert tiktoken_counts == json_counts and tiktoken_counts.total() == len(rows)


def test_totals_reflect_inserts_updates_and_deletes_and_ignore_replays(spark, ledger):
    batches = [
        inserted(
            make_token_counts_df(
                spark,
                "web,en,v1,10,40\nweb,en,v1,10,40\nweb,en,v2,7,40\n,,v1,3,\nbooks,de,v1,5,20",
            )
        ),
        compute_count_deltas(
            make_token_counts_df(spark, "web,en,v1,10,40"),
            make_token_counts_df(spark, "web,fr,v1,12,44"),
        ),
        deleted(make_token_counts_df(spark, "books,de,v1,5,20")),
        inserted(count_tokens(documents(spark, []), [Tokenizer.words()])),
    ]
    assert ledger.totals().collect() == []
    applied = [
        ledger.commit(batches[batch_id], batch_id) for batch_id in (0, 1, 1, 2, 0, 3)
    ]
    assert applied == [True, True, False, True, False, True]
    assert sorted_lines(ledger.totals()) == [
        ",,v1,1,3,0",
        "web,en,v1,1,10,40",
        "web,en,v2,1,7,40",
        "web,fr,v1,1,12,44",
    ]
    assert "web,en,v1,2,20,80" in sorted_lines(ledger.totals(0))


def test_interrupted_or_rejected_batch_leaves_store_unchanged(spark, ledger):
    counts_df = make_token_counts_df(spark, "web,en,v1,10,40")
    with stop_at(Files, "move"), pytest.raises(Stopped):
        ledger.commit(inserted(counts_df), 0)
    with pytest.raises(ValueError, match="before batch 0"):
        ledger.commit(inserted(counts_df), 1)
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(deleted(counts_df), 0)
    assert ledger.last_batch() == -1
    assert ledger.commit(inserted(counts_df), 0)
    assert sorted_lines(ledger.totals()) == ["web,en,v1,1,10,40"]
