"""Tests for quality metrics against brute force, and for rule ordering and short-circuiting in the cascade."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, avg, expr, repeat, sha2

from tallyhouse.llm.quality import (
    STANDARD_RULES,
    TOO_SHORT,
    Cascade,
    QualityRule,
    RuleProfile,
)
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_corpus,
    make_documents_df,
    make_document_rows,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import collect_rows

# Synthetic low-quality texts, each violating exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": "nine words are one too few to be kept",
    "repeated_passages": f"{generate_text(1, 10)} {generate_text(2, 30)} {generate_text(1, 10)}",
    "symbols": generate_text(3, 40).replace(" ", "# "),
    "repeated_lines": generate_text(4, 60, line_words=60) + "\nok" * 4,
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(5, 20).split()),
    "odd_word_length": " ".join(word * 12 for word in generate_text(6, 20).split()),
    "shouting": generate_text(7, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
}


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_brute_force(spark, tmp_path, sample_documents):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices("ab \n\t", [3, 1, 3, 1, 1], k=length))
        for length in range(0, 240, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *repetitive_texts,
        generate_text(0, 100_000) * 2,
        *(row["text"] for row in sample_documents),
    ]
    result_df = quality_verdicts(
        spark, write_corpus(tmp_path, make_document_rows(texts))
    )
    verdicts = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        assert verdicts[doc_id].items() >= compute_expected_metrics(text).items()
        assert not (verdicts[doc_id]["base_failed"] and verdicts[doc_id]["kept"])
    assert not uses_python_udf(result_df)


def test_verdicts_match_quality_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.where("NOT base_failed")
        .agg(avg(expr("int(int(kept) = quality)")))
        .first()[0]
        > 0.99
    )


def test_each_rule_rejects_its_violating_text_regardless_of_rule_order(spark):
    df = make_documents_df(
        spark, make_document_rows([*LOW_QUALITY_TEXTS.values(), generate_text(9, 50)])
    )
    for rules in (STANDARD_RULES, STANDARD_RULES[::-1]):
        assert collect_rows(Cascade(rules).judge(df), "doc_id", "rejected_by") == list(
            enumerate([*LOW_QUALITY_TEXTS, None])
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda m: assert_true(m["n_words"] >= 10).isNotNull()
    )
    df = make_documents_df(spark, make_document_rows(["short", generate_text(0, 20)]))
    assert collect_rows(Cascade([TOO_SHORT, raising_rule]).filter(df), "doc_id") == [
        (1,)
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("idle", "costly", "shadow", "cheap")]
    profile = RuleProfile(
        cost={"idle": 1, "costly": 100, "shadow": 11, "cheap": 10},
        outcomes={
            frozenset({"cheap", "shadow"}): 20,
            frozenset({"costly"}): 50,
            frozenset(): 30,
        },
    )
    assert [rule.name for rule in profile.best_order(rules)] == [
        "cheap",
        "costly",
        "idle",
        "shadow",
    ]


def test_profiling_orders_fast_rule_before_slow_rule(spark):
    slow_rule = QualityRule(
        "slow",
        lambda m: F.length(sha2(repeat(m.text, 20_000), 512)) + m["n_words"] < 138,
    )
    df = make_documents_df(
        spark,
        make_document_rows(generate_text(seed, 5 + seed % 10) for seed in range(200)),
    )
    cascade = Cascade([slow_rule, TOO_SHORT])
    assert cascade.profile(df).outcomes == {
        frozenset(): 100,
        frozenset({"slow", "too_short"}): 100,
    }
    assert cascade.tuned_for(df).rules == (TOO_SHORT, slow_rule)


def test_handles_duplicate_rows_and_column_name_collisions(spark):
    rows = [{"doc_id": None, "text": generate_text(0, 20)}] * 2 + [{"doc_id": 1}]
    df = make_documents_df(spark, rows, "n_words", "kept", "steps")
    cascade = Cascade().tuned_for(df)
    assert (
        collect_rows(cascade.filter(df), "doc_id", "n_words", "kept")
        == [(None, "clash", "clash")] * 2
    )
    assert collect_rows(cascade.judge(df), "doc_id", "n_words", "kept") == [
        (None, 20, True)
    ] * 2 + [(1, 0, False)]


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path, [])).isEmpty()
