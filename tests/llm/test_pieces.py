"""Tests that tokenization via the chunk table exactly matches the SentencePiece library."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallymart.llm import pieces, queries
from tallymart.llm.corpus import read_table, get_tokenizer_path
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import frame


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.mark.parametrize("block_bytes", [1, 2_000, pieces.BLOCK_BYTES])
def test_encode_matches_library_on_edge_cases_for_any_block_size(
    spark, model, library, block_bytes
):
    # Build synthetic strings from fragments that could break chunk splitting.
    fragments = [" ", " ", "  ", " " * 19, "▁", "\n", "\r", "\t", "\0", "\xa0"]
    fragments += ["the", "ing", "1", "é", "ﬁ", "😀", "<s>", ";"]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(120)
    ]
    rows += [
        (200, None),
        (201, " "),
        (None, "no id"),
        (202, "twice"),
        (202, "twice"),
        (202, "same id"),
    ]
    rows += [(203, " ".join(generate_words(0, 30_000))), (204, "x" * 20_000)]
    encoded_rows = pieces.encode(
        with_conflicting_columns(documents(spark, rows)), model, block_bytes
    ).collect()
    assert Counter((doc_id, *ids) for doc_id, ids in encoded_rows) == Counter(
        (doc_id, *library.encode(text or "")) for doc_id, text in rows
    )


def test_decode_restores_text_and_preserves_other_columns(spark, model, library):
    text = "  Ünïcode 😀\n\tand  spaces "
    rows = [
        (1, library.encode(text), "old"),
        (2, [], "old"),
        (3, None, "old"),
        (4, [None, *library.encode("a")], ""),
    ]
    decoded_df = pieces.decode(
        frame(spark, "doc_id long, ids array<int>, text string", rows), model
    )
    assert sorted(decoded_df.collect()) == [(1, text), (2, ""), (3, None), (4, "a")]


def test_empty_input_returns_no_rows(spark):
    assert queries.round_trip_digests(documents(spark, [])).collect() == []


def test_rejects_model_with_pieces_spanning_words(spark, model, tmp_path):
    # Append one synthetic piece to the serialized model as a protobuf field.
    piece = "of▁the".encode()
    (tmp_path / "m.model").write_bytes(
        Path(model).read_bytes() + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="of▁the"):
        pieces.encode(documents(spark, []), str(tmp_path / "m.model"))


def test_sample_digests_match_library(spark, sample_tables, library):
    def compute_digests(text):
        ids = library.encode(text)
        payloads = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *[
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        ]

    expected = [
        (doc.doc_id, *compute_digests(doc.text))
        for doc in read_table(spark, sample_tables, "documents").collect()
    ]
    assert sorted(
        queries.sentencepiece_round_trip(spark, sample_tables).collect()
    ) == sorted(expected)
