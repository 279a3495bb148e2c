"""Tests for the forward-backward algorithm against enumerated segmentations, and for held-out accuracy."""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.lattice import Lattice
from tallyhouse.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_corpus,
    make_documents_df,
    make_document_rows,
)
from tests.support import collect_rows

PIECES = (
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"aba",
    b" ba",
    b"baab",
    "é".encode(),
    b"b\xc3",
)


def iter_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    words_by_text = {
        "": [],
        "12!": [],
        "Abaabé": [" abaabé"],
        "ba, ABAB-b\n": [" ba", " abab", " b"],
    }
    log_likelihoods = np.zeros((len(words_by_text), 2))
    counts = np.zeros(len(PIECES))
    for row_idx, words in enumerate(words_by_text.values()):
        for word in words:
            segmentations = list(iter_segmentations(word.encode()))
            segmentation_probs = np.array(
                [
                    probabilities[segmentation].prod(axis=0)
                    for segmentation in segmentations
                ]
            )
            log_likelihoods[row_idx] += np.log(segmentation_probs.sum(axis=0))
            for segmentation, posterior in zip(
                segmentations, segmentation_probs[:, 0] / segmentation_probs[:, 0].sum()
            ):
                np.add.at(counts, segmentation, row_idx * posterior)
    texts = pa.array(list(words_by_text))
    assert LanguageModel(("x", "y"), PIECES, probabilities).log_likelihoods(
        texts
    ) == pytest.approx(log_likelihoods)
    assert Lattice(PIECES).expected_counts(
        texts, np.arange(4), probabilities[:, 0]
    ) == pytest.approx(counts)


def test_scores_very_long_word_without_truncation():
    (score,) = Lattice(PIECES).log_likelihoods(
        pa.array(["z" * 100_000]), np.full((len(PIECES), 1), 4e-7)
    )
    assert score == pytest.approx(100_001 * math.log(4e-7))


def test_classifies_held_out_documents_without_label_leakage(
    spark, tmp_path, sample_documents
):
    held_out = {
        row["doc_id"]: row["lang"]
        for row in sample_documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "leak"} if row["doc_id"] in held_out else row
        for row in sample_documents
    ]
    predictions = collect_by_id(
        predicted_languages(spark, write_corpus(tmp_path, masked_rows))
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out.keys()
    assert sum(
        predictions[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()
    ) > 0.98 * len(held_out)
    assert len(predictions) == len(masked_rows) and all(
        0.25 <= row["score"] <= 1 for row in predictions.values()
    )


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    training_examples = [
        (1, "aaa", "y"),
        (1, "aaa", "y"),
        (2, "aaa", "x"),
        (3, "bbb", None),
        (None, None, "z"),
    ]
    rows = [
        dict(zip(("doc_id", "text", "lang"), example)) for example in training_examples
    ]
    model = LanguageModel.fit(
        make_documents_df(spark, rows, "language", "word", "count"), PIECES
    )
    predictions_df = model.predict(
        make_documents_df(
            spark, make_document_rows(EDGE_CASE_TEXTS), "score", "lang_pred"
        )
    )
    assert collect_rows(predictions_df, "doc_id", "lang_pred", "score") == [
        (doc_id, "x", 0.5) if any(map(str.isalpha, text or "")) else (doc_id, "und", 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_sample_is_capped_per_language_and_keeps_rare_languages(spark):
    rows = [
        {"doc_id": doc_id, "text": "a", "lang": "rare" if doc_id < 3 else "hot"}
        for doc_id in range(900)
    ]
    sample_df = language._sample_per_language(
        make_documents_df(spark, rows), ["hot", "rare"], [897, 3], limit=10
    )
    assert collect_rows(sample_df.groupBy("language").count()) == [(0, 10), (1, 3)]


@pytest.mark.parametrize(
    ("texts", "wanted"), [([], []), (["unlabelled"], [("und", 0)])]
)
def test_language_is_undetermined_without_training_labels(
    spark, tmp_path, texts, wanted
):
    assert (
        collect_rows(
            predicted_languages(
                spark, write_corpus(tmp_path, make_document_rows(texts))
            ),
            "lang_pred",
            "score",
        )
        == wanted
    )
