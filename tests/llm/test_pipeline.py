"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tallyhouse.llm.runtime import materialize
from tests.llm.support import (
    write_corpus,
    make_documents_df,
    reference_token_ids,
    make_document_rows,
    generate_text,
)
from tests.support import collect_rows


def test_each_stage_output_propagates_downstream(spark):
    # The password is a dummy value for this test.
    secret_text = f"{generate_text(1, 60)} password = made-up-42 {generate_text(2, 60)}"
    long_text = generate_text(3, 20_000)
    low_quality = [None, "", "too short", generate_text(4, 50).upper()]
    duplicates = [secret_text, f"{secret_text} again", secret_text.replace("\n", " ")]
    rows = make_document_rows(
        [secret_text, long_text, generate_text(5, 80), *low_quality, *duplicates]
    )
    rows = [
        row | {"source": ("a", None)[row["doc_id"] % 2], "n_chars": -1}
        for row in [*rows, rows[2]]
    ]
    input_df = make_documents_df(
        spark,
        [*rows, {"text": generate_text(6, 30)}],
        "row",
        "secrets",
        "content",
        "kept",
        "position",
    )

    outputs = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = outputs

    assert all(output_df.dtypes == input_df.dtypes for output_df in outputs[:-1])
    assert [doc_id for (doc_id,) in collect_rows(filtered_df, "doc_id")] == [
        None,
        0,
        1,
        2,
        2,
        7,
        8,
        9,
    ]
    assert [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        1,
        2,
    ]
    expected_texts = {
        None: generate_text(6, 30),
        0: secret_text.replace("made-up-42", "[REDACTED]"),
        1: long_text,
        2: generate_text(5, 80),
    }
    assert collect_rows(redacted_df, "doc_id", "text") == list(expected_texts.items())
    assert collect_rows(redacted_df, "doc_id", "n_chars") == [
        (None, None),
        (0, len(expected_texts[0])),
        (1, -1),
        (2, -1),
    ]

    copies_by_doc = Counter(doc_id for (doc_id,) in collect_rows(mixed_df, "doc_id"))
    assert (copies_by_doc[0], copies_by_doc[1], copies_by_doc[2]) == (2, 1, 2)
    packed_token_counts = Counter(
        (doc_id, start + offset, token)
        for doc_id, start, ids in collect_rows(packed_df, "doc_id", "start", "ids")
        for offset, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    )
    assert packed_token_counts == {
        (doc_id, offset, token): count
        for doc_id, count in copies_by_doc.items()
        for offset, token in enumerate(
            reference_token_ids("word_bpe_49k.json", expected_texts[doc_id])
        )
    }


def test_empty_input_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
