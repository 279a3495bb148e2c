"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the columns of ``docs``. Usage: ``spark-submit corpus_pipeline.py <data dir> <output dir>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyhouse.llm.jaccard import JaccardJoin
from tallyhouse.llm.quality import Cascade
from tallyhouse.llm.queries import (
    read_documents,
    plan_standard_mix,
    build_standard_packing,
)
from tallyhouse.llm.runtime import materialize
from tallyhouse.llm.secrets import ScanLedger, redact
from tallyhouse.session import build_session, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule. Documents with null or empty text are dropped."""
    return Cascade().tuned_for(docs).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each group of exact and near duplicates. Identical rows are kept once."""
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scanned_df = ScanLedger(spark, new_scratch_path(spark)).scan(
        docs.select(struct("*").alias("row"), "text")
    )
    redacted_text = redact(col("row.text"), col("secrets"))
    redacted_row = col("row").withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    return scanned_df.select(
        when(size("secrets") > 0, redacted_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document 0 to 2 times. Null counts as its own source."""
    return plan_standard_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its token ids. Every copy of a document is packed."""
    return build_standard_packing(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    folders = parser.parse_args()
    run(build_session(), folders.data).write.parquet(folders.output)
