"""Quality filtering with a short-circuiting cascade of rules, using only Spark SQL functions.

Each rule's run time and rejection count are profiled on a sample. The rules are then chained in one ``CASE``
expression, in descending order of rejections per unit of cost, so that expensive rules run only on documents that
passed the earlier ones. The sample affects only the rule order: every order keeps the same documents.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.columns import (
    NON_WHITESPACE,
    WHITESPACE,
    array_sum,
    let,
    null_to_empty,
    word_count,
    words,
)

WINDOW_WORDS = 5
SAMPLE_ROWS = 1000


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _build_ngrams(tokens: Column) -> Column:
    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (WINDOW_WORDS - 1), lit(0))
    )
    return transform(
        start_tokens,
        lambda _, i: concat_ws(" ", *(tokens[i + j] for j in range(WINDOW_WORDS))),
    )


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(entries, index - 1)["window"], get(entries, index + 1)["window"]
            )

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda pos, i: least(pos - get(starts, i - 1), lit(WINDOW_WORDS)),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        return when(
            _count_duplicates(ngrams) > 0,
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(let(words(text), _build_ngrams), count_from_ngrams)


# Text metrics available to rules. Line metrics ignore blank lines.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: length(regexp_replace(text, WHITESPACE, "")),
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_non_letters": _make_match_counter(rf"[{NON_WHITESPACE}&&[^\p{{L}}\p{{M}}]]"),
    "n_lines": lambda text: size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text: let(_split_nonblank_lines(text), _count_duplicates),
    "n_stutters": _make_match_counter(
        rf"(?<!{NON_WHITESPACE})({NON_WHITESPACE}++)(?={WHITESPACE}++\1(?!{NON_WHITESPACE}))"
    ),
    "n_repeat_words": _count_repeated_words,
}


class TextMetrics:
    """Metrics of a ``text`` column. Those that are not precomputed are evaluated where a rule references them."""

    def __init__(self, text: Column, precomputed: Mapping[str, Column]):
        self.text = text
        self._known = precomputed

    def __getitem__(self, name: str) -> Column:
        return (
            self._known[name]
            if name in self._known
            else METRICS[name](self.text).cast("long")
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate for rejecting documents. A document passes if the predicate evaluates to null."""

    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("stuttering", lambda m: 10 * m["n_stutters"] > 3 * m["n_words"]),
    QualityRule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(2, 20),
    ),
    QualityRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    QualityRule("few_letters", lambda m: 10 * m["n_non_letters"] > 6 * m["word_chars"]),
)
# Most rules are ratios with one of these as the denominator.
SHARED_METRICS = ("n_words", "word_chars")


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds per rule, and document counts per combination of failed rules."""

    cost: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self, rules: Sequence[QualityRule]) -> tuple[QualityRule, ...]:
        """Order rules greedily by rejections per unit of cost, counting only documents that pass the earlier rules."""
        ordered, pending, remaining = [], list(rules), dict(self.outcomes)

        def score_rule(rule: QualityRule) -> tuple[float, float]:
            cost = max(self.cost.get(rule.name, 0), 1)
            return (
                sum(count for failed, count in remaining.items() if rule.name in failed)
                / cost,
                -cost,
            )

        while pending:
            ordered.append(max(pending, key=score_rule))
            pending.remove(ordered[-1])
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if ordered[-1].name not in failed
            }
        return tuple(ordered)


@dataclass(frozen=True)
class Cascade:
    """Quality rules evaluated in order, after precomputing the ``upfront`` metrics for every document.

    Only the ``text`` column is read. Null is treated as empty text, which the standard rules reject as too short.
    Rows are evaluated independently, so duplicates get the same result and no shuffle is needed.
    """

    rules: Sequence[QualityRule] = STANDARD_RULES
    upfront: Sequence[str] = SHARED_METRICS

    def profile(
        self, documents: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> RuleProfile:
        """Run every rule on about ``sample_rows`` documents, timing each with the executor's clock."""

        def trace_rules(metrics: TextMetrics) -> Column:
            def record_step(failed_rule: Column) -> Column:
                nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast(
                    "long"
                )
                return struct(
                    failed_rule.cast("string").alias("failed"), nano_time.alias("clock")
                )

            return array(
                record_step(lit(None)),
                *(
                    record_step(when(rule.rejects(metrics), rule.name))
                    for rule in self.rules
                ),
            )

        sample_df = documents.select("text").sample(
            min(1.0, sample_rows / max(documents.count(), 1)), seed=0
        )
        steps = col("steps")
        elapsed_ns = [
            F.sum(steps[index + 1]["clock"] - steps[index]["clock"])
            for index in range(len(self.rules))
        ]
        traces_df = sample_df.select(self._with_measures(trace_rules).alias("steps"))
        outcomes = (
            traces_df.groupBy(array_compact(steps["failed"]))
            .agg(F.count("*"), array(*elapsed_ns))
            .collect()
        )
        return RuleProfile(
            cost={
                rule.name: sum(times[index] for *_, times in outcomes)
                for index, rule in enumerate(self.rules)
            },
            outcomes={frozenset(failed): count for failed, count, _ in outcomes},
        )

    def tuned_for(
        self, documents: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "Cascade":
        """Return a cascade with the rules reordered to reduce cost on a sample. An empty input keeps the order."""
        return Cascade(
            self.profile(documents, sample_rows).best_order(self.rules), self.upfront
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite the ``upfront`` metric columns, ``rejected_by`` (the first failed rule) and ``kept``."""

        def build_result(metrics: TextMetrics) -> Column:
            metric_columns = (metrics[name].alias(name) for name in self.upfront)
            return struct(
                *metric_columns, self._first_failure(metrics).alias("rejected_by")
            )

        result = col("kept")
        fields = {name: result[name] for name in (*self.upfront, "rejected_by")}
        evaluated_df = documents.withColumn("kept", self._with_measures(build_result))
        return evaluated_df.withColumns(
            fields | {"kept": result["rejected_by"].isNull()}
        )

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, with their columns unchanged."""
        return documents.where(self._with_measures(self._first_failure).isNull())

    def _first_failure(self, metrics: TextMetrics) -> Column:
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.rejects(metrics), rule.name)
        return case_expr

    def _with_measures(self, build_expr: Callable[[TextMetrics], Column]) -> Column:
        metrics = TextMetrics(null_to_empty("text"), {})
        precomputed = struct(
            metrics.text.alias("text"),
            *(metrics[name].alias(name) for name in self.upfront),
        )
        return let(
            precomputed,
            lambda row: build_expr(
                TextMetrics(row["text"], {name: row[name] for name in self.upfront})
            ),
        )
