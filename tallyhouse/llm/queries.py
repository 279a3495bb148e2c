"""Predefined queries that run the operators on full tables. Each takes ``(spark, data_dir)`` and covers every row."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm import mixing, quality, secrets
from tallyhouse.llm.extraction import extract_articles
from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.language import LanguageModel, read_pieces
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import Encoding, get_vocabulary_path
from tallyhouse.operators.sizing import repartition_if_needed
from tallyhouse.session import new_scratch_path
from tallyhouse.sources.lake import Lake

EOS_TOKEN_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(Lake(spark, data_dir).table("documents"), "doc_id")


def build_standard_packing(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 word-level tokens, returning each chunk with its ids and their checksum."""
    chunks_df = pack_documents(
        documents,
        Encoding.from_file(get_vocabulary_path("word_bpe_49k.json"), EOS_TOKEN_ID),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the standard packing, with a checksum of its token ids."""
    return build_standard_packing(read_documents(spark, data_dir)).drop("ids")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back by key and return its offset, token count and checksum."""
    encoding = Encoding.from_file(
        get_vocabulary_path("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    written_store = TokenStore.write(
        Lake(spark, data_dir).table("documents"), new_scratch_path(spark), encoding
    )
    store = TokenStore.open(written_store.uri)
    return store.read(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The quarter marked ``held_out`` is excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    pieces = read_pieces(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    model = LanguageModel.fit(documents.where("NOT held_out"), pieces)
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per base kind, a digest of those spans, and the spans of all kinds.

    Spans of a base kind cover the whole match, so an assignment's span runs from its name to the end of its value.
    """
    rules = [
        replace(rule, whole_match=rule in secrets.BASE_RULES)
        for rule in secrets.STANDARD_RULES
    ]
    kinds = lit([rule.kind for rule in rules])
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        def to_sort_key(span: Column) -> Column:
            label = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                span["start"], array_position(kinds, span["kind"]), label.alias("label")
            )

        return array_join(sort_array(transform(spans, to_sort_key))["label"], ",")

    ledger = secrets.ScanLedger(spark, new_scratch_path(spark), rules)
    return ledger.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five metrics per document, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_documents(spark, data_dir)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = (
        quality.Cascade(upfront=metric_names).tuned_for(documents).judge(documents)
    )
    metrics = quality.TextMetrics(
        col("text"), {name: col(name) for name in metric_names}
    )
    base_failed = quality.TOO_SHORT.rejects(
        metrics
    ) | quality.REPEATED_PASSAGES.rejects(metrics)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def plan_standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, (3, 1, 2)),
        budget_share=1.5,
        max_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    return plan_standard_mix(read_documents(spark, data_dir)).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard threshold of 0.75."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and its length, using a wrapper inferred from all pages of the same host."""
    articles_df = extract_articles(
        repartition_if_needed(Lake(spark, data_dir).table("pages"), "page_id")
    )
    return articles_df.withColumn("n_chars", length("text").cast("long"))
