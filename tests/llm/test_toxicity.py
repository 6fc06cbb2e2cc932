"""Tests for lexicon matching and training. The toxic terms and their obfuscated spellings are synthetic test data."""

import zlib
from collections import Counter

import pytest

from tallymart.llm import queries
from tallymart.llm.corpus import read_table
from tallymart.llm.lexicon import Lexicon, LexiconMatcher
from tallymart.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import data_dir, frame

LEXICON = Lexicon(
    {"idiot*": 4.0, "loser": 4.0, "trash": 4.0, "sot": 4.0, "shut up": 3.0, "dim+": 1.0}
)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You IDIOT, idiots!", {"idiot*": 2}),
        ("1d10t l0$3r 1oser 7r@5h", {"idiot*": 1, "loser": 2, "trash": 1}),
        ("іdіоt ΤRΑSΗ ｌｏｓｅｒ 𝐥𝐨𝐬𝐞𝐫", {"idiot*": 1, "trash": 1, "loser": 2}),
        ("lo\u200bser tr\u0336ash", {"loser": 1, "trash": 1}),
        ("@loser trash$$$ loser99", {"loser": 2, "trash": 1}),
        ("shut...\n up", {"shut up": 1}),
        ("a dim dimwit", {"dim+": 1}),
        ("closer losers ioser trashy room 507", {}),
        ("the trash can is idiot-proof", {}),
        ("trash in the trash bags, you trash candle", {"trash": 2}),
        ("", {}),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_allowlisted_phrases(
    text, expected
):
    assert LexiconMatcher(LEXICON).match(text)[0] == expected


def test_scores_edge_case_rows_and_normalizes_by_length(spark):
    filler = " ".join(generate_words(0, 50_000))
    toxic = [
        (1, "you loser"),
        (1, "you loser"),
        (None, "idiot"),
        (2, filler + " loser" * 100),
    ]
    clean = [(1, "fine"), (3, filler + " loser"), (4, None), (5, "")]
    docs_df = with_conflicting_columns(documents(spark, toxic + clean))
    scores = score_toxicity(docs_df, LEXICON).collect()
    assert all(0 <= row.score <= 1 for row in scores)
    assert [(row.doc_id, row.score >= 0.5) for row in scores] == [
        (row[0], row in toxic) for row in toxic + clean
    ]
    assert drop_toxic(docs_df, LEXICON).collect() == docs_df.collect()[len(toxic) :]


def test_learns_words_and_stems_from_noisy_labels(spark):
    toxic_terms = ["blork", "zanka", "zankel", "zankum"]
    texts = [
        " ".join(
            generate_words(seed % 7, 30)
            + [f"no{seed}", toxic_terms[seed % 4] * (seed < 40)]
        )
        for seed in range(200)
    ]
    labels = [(seed, int(seed < 40)) for seed in range(200)]
    labels += [(0, 0), (1, 1), (50, None), (None, 1), (200, 0), (999, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (200, None)])
    )
    lexicon = learn_lexicon(
        docs_df, with_conflicting_columns(frame(spark, LABELS_SCHEMA, labels))
    )
    assert {"blork", "zank+"} <= set(lexicon.weights) <= {"zank+", *toxic_terms}
    scores = [
        lexicon.score(*LexiconMatcher(lexicon).match(text))
        for text in ("bl0rk", "zankish", "blorky", texts[99])
    ]
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_empty_training_set_flags_nothing_as_toxic(spark):
    empty_df = documents(spark, [])
    lexicon = learn_lexicon(empty_df, frame(spark, LABELS_SCHEMA))
    assert lexicon.score(*LexiconMatcher(lexicon).match("idiot")) < 0.5
    assert (
        score_toxicity(empty_df, lexicon).collect()
        == drop_toxic(empty_df, lexicon).collect()
        == []
    )


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    sample_dir = data_dir("sf0.1")
    scores = (
        queries.toxicity_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scores if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
