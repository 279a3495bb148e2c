"""Tests for the algebraic properties of the multiset hash, on individual texts and on DataFrames."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.fingerprints import (
    LANES,
    apply_edits,
    add_fingerprints,
    delete,
    compute_fingerprint,
    from_hex,
    add_paragraphs,
    tanimoto_similarity,
    merge_fingerprints,
    to_hex,
    with_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    generate_text,
    uses_python_udf,
)
from tests.support import make_df, collect_rows

EDIT_SCHEMA = "doc_id long, inserted string, deleted string"


def of(text: str | None):
    return compute_fingerprint(lit(text).cast("string"))


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\na\nb\nc", "a\nb\nC"]
    original, permuted, duplicated, changed = evaluate(spark, *map(of, texts))
    assert original == permuted and original != duplicated and original != changed
    assert evaluate(spark, of(None), of("")) == [[0] * len(original)] * 2


def test_inserts_and_deletes_paragraphs_without_the_original_text(spark):
    stored = from_hex(to_hex(of("a\nb")))
    equivalent_fingerprints = [
        of("a\nb\nc"),
        add_paragraphs(stored, lit("c")),
        add_fingerprints(stored, of("c")),
        delete(of("x\nc\nb\nb\na"), lit("b\nx")),
    ]
    assert len(set(evaluate(spark, *map(to_hex, equivalent_fingerprints)))) == 1


def test_lanes_wrap_around_on_overflow(spark):
    max_lanes = from_hex(lit("7fffffff" * LANES))
    wrapped, restored = evaluate(
        spark,
        add_paragraphs(max_lanes, lit("a")),
        to_hex(delete(add_paragraphs(max_lanes, lit("a")), lit("a"))),
    )
    assert (
        -(2**31) <= min(wrapped) < 0 < max(wrapped) < 2**31
        and restored == "7fffffff" * LANES
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    lines = generate_text(0, 12 * 80).split("\n")
    shifted = [of("\n".join(lines[shift : shift + 40])) for shift in (0, 10, 20, 40)]
    estimates = evaluate(
        spark, *(tanimoto_similarity(shifted[0], other) for other in shifted)
    )
    assert estimates[0] == 1 and estimates == pytest.approx(
        [1, 30 / 50, 20 / 60, 0], abs=0.15
    )
    assert evaluate(
        spark,
        tanimoto_similarity(of(""), of(None)),
        tanimoto_similarity(of(""), of("a")),
    ) == [1, 0]


def test_similarity_detects_partial_paragraph_overlap_and_weights_by_length(spark):
    first, second, third = (
        generate_text(seed, 200).replace("\n", " ") for seed in range(3)
    )
    half_rewritten, retitled, respaced = evaluate(
        spark,
        tanimoto_similarity(of(f"{first} {second}"), of(f"{first} {third}")),
        tanimoto_similarity(of(f"One title\n{first}"), of(f"Another heading\n{first}")),
        tanimoto_similarity(of(first), of(first.replace(" ", "  "))),
    )
    assert half_rewritten == pytest.approx(1 / 3, abs=0.15)
    assert 0.9 < retitled < respaced < 1


def test_group_fingerprint_equals_fingerprint_of_concatenated_texts(spark):
    groups = {
        None: [*EDGE_CASE_TEXTS, generate_text(0, 100_000)],
        "copies": ["twin"] * 50,
        "void": [None],
    }
    rows = [
        {"source": source, "text": text}
        for source, texts in groups.items()
        for text in texts
    ]
    concatenated_rows = [
        {"source": source, "text": "\n".join(filter(None, texts[::-1]))}
        for source, texts in groups.items()
    ]
    merged_df = merge_fingerprints(
        with_fingerprint(make_documents_df(spark, rows, "fingerprint")), ["source"]
    )
    assert collect_rows(merged_df) == collect_rows(
        with_fingerprint(make_documents_df(spark, concatenated_rows)),
        "source",
        "fingerprint",
    )
    assert not uses_python_udf(merged_df)


def test_apply_edits_updates_stored_fingerprints(spark):
    before = ["a\nb\nb", "kept", "gone"]
    after = ["b\nd\na\nd", "kept", None, "new"]
    edits = [
        (0, None, "c"),
        (0, "c", "b"),
        (0, "d", None),
        (0, "d", ""),
        (2, None, "gone"),
        (3, "new", None),
    ]
    updated_df = apply_edits(
        with_fingerprint(make_documents_df(spark, make_document_rows(before))),
        make_df(spark, EDIT_SCHEMA, edits),
    )
    assert collect_rows(updated_df) == collect_rows(
        with_fingerprint(make_documents_df(spark, make_document_rows(after))),
        "doc_id",
        "fingerprint",
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert apply_edits(
        with_fingerprint(make_documents_df(spark, [])), make_df(spark, EDIT_SCHEMA, [])
    ).isEmpty()
