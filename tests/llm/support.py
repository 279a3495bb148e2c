"""Synthetic corpora and helpers for the text operator tests."""

import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm.tokens import Encoding, get_vocabulary_path
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic edge cases: null, empty and short texts, unusual whitespace, Unicode, punctuation and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Four Words Only Here",
    "tab\tand\x0bvertical\x0ctab\r\nand  double  blanks \n\n trailing ",
    "no\u00a0break\u2003 em  space\u3000 wide \u0085 next\u2028 line",
    "Ünï ÇÖDÉ 😀 𝒜stral e\u0301 \u0301accent İstanbul ΟΔΟΣ 漢字 \ufeffmark \x00nul",
    "it's we'll I'M 'quoted' a.b,c... 3.14, x, <|endoftext|>  <|startoftext|>.",
    "1234 5678 !!! ???",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate ``n_words`` random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_documents_df(
    spark: SparkSession, rows: list[dict], *conflicting_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame, adding dummy ``conflicting_columns`` to test name collisions."""
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: lit("clash") for name in conflicting_columns})
    )


def write_corpus(
    data_dir: Path,
    rows: list[dict],
    name: str = "documents",
    schema: str = DOCUMENT_SCHEMA,
) -> str:
    """Write the rows as a Parquet table in ``data_dir`` and return the directory path."""
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


@cache
def encoding_of(name: str) -> Encoding:
    return Encoding.from_file(get_vocabulary_path(name), end_id=2)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode a document directly with the ``tokenizers`` library and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(name)))
