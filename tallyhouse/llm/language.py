"""Language identification with unigram models that marginalise over all segmentations.

Each language is a probability distribution over the subword pieces of a fixed, public vocabulary. The likelihood of
a text is the sum over all its segmentations, computed with the forward algorithm. The distributions are trained by
expectation maximisation (Kudo, "Subword Regularization", 2018); the vocabulary is never changed.

Pieces never cross word boundaries, so the likelihood of a text is the product of its word likelihoods, which each
worker computes once and caches.
"""

import base64
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import WordCache, split_into_words
from tallyhouse.llm.columns import words
from tallyhouse.llm.lattice import Lattice
from tallyhouse.llm.runtime import prepare_python_workers, materialize
from tallyhouse.operators.sizing import cores, collect_metadata

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2000
ITERATIONS = 3
# The model is serialized to every task and takes 8 bytes per (language, piece) pair.
MAX_LANGUAGES = 500
# Weight of the uniform distribution mixed into each language, so that no text has zero probability.
SMOOTHING = 0.02
_LETTER = r"\p{L}"


def read_pieces(path: str | Path) -> tuple[bytes, ...]:
    """Read the pieces of a rank file (one Base64 piece and its rank per line) and add all 256 single bytes."""
    file_pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    )
    return tuple(
        sorted({*filter(None, file_pieces), *(bytes([byte]) for byte in range(256))})
    )


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier. ``probabilities`` has one row per piece and one column per language."""

    languages: tuple[str, ...]
    pieces: tuple[bytes, ...] = field(repr=False, compare=False)
    probabilities: np.ndarray = field(repr=False, compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4, repr=False)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        pieces: Sequence[bytes],
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        iterations: int = ITERATIONS,
    ) -> "LanguageModel":
        """Train on the full ``text`` of at most ``documents_per_language`` rows per ``lang``.

        Rows are sampled by a hash of id and text. Rows with a null label or text are ignored, and duplicates
        count once. With no training rows, the model has no languages.
        """
        prepare_python_workers(labelled_df.sparkSession)
        labelled_df = labelled_df.select("doc_id", "lang", "text").dropna(
            subset=["lang", "text"]
        )
        doc_counts = (
            collect_metadata(
                labelled_df.groupBy("lang").count(), "languages", MAX_LANGUAGES
            )
            .sort_by("lang")
            .to_pydict()
        )
        languages = tuple(doc_counts["lang"])
        pieces = tuple(pieces)
        model = cls(
            languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces))
        )
        if languages:
            sample_df = _sample_per_language(
                labelled_df, languages, doc_counts["count"], documents_per_language
            )
            grouped_words = sample_df.withColumn(
                "word", explode(words(col("text")))
            ).groupBy("language", "word")
            word_counts_df = materialize(
                grouped_words.count().repartition(cores(labelled_df))
            )
            for _ in range(iterations):
                model = model._improved(word_counts_df)
        return model

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add or overwrite ``lang_pred`` and its posterior probability ``score``. Only ``text`` is read.

        The prior is uniform, and ties are broken by language name. A text that is null or contains no letters
        gets ``und`` with score 0, as does every text if the model has no languages.
        """

        @arrow_udf("language long, score double")
        def classify(texts: pa.Array) -> pa.Array:
            scores = self.log_likelihoods(texts)
            confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return pa.StructArray.from_arrays(
                [scores.argmax(axis=1), confidence], ["language", "score"]
            )

        if not self.languages:
            return documents.withColumns(
                {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
        prepare_python_workers(documents.sparkSession)
        has_letter = col("text").rlike(_LETTER)
        prediction = col("lang_pred")
        return documents.withColumn(
            "lang_pred", classify(coalesce("text", lit("")))
        ).withColumns(
            {
                "lang_pred": when(
                    has_letter, lit(list(self.languages))[prediction["language"]]
                ).otherwise(UNDETERMINED),
                "score": when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        tokens, offsets = split_into_words(texts)
        cached_scores, cache_indices = _get_word_score_cache(self).look_up(tokens)
        by_language = (
            cached_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return np.column_stack(
            [
                np.bincount(text_indices, scores[cache_indices], len(texts))
                for scores in by_language
            ]
        )

    def _improved(self, word_counts_df: DataFrame) -> "LanguageModel":
        """Run one EM iteration. The driver collects at most one count per (language, piece) pair."""

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(self.probabilities)
            for batch in batches:
                labels = batch["language"].to_numpy()
                for language in np.unique(labels):
                    rows = batch.filter(labels == language)
                    probabilities = self.probabilities[:, language].copy()
                    weights = rows["count"].to_numpy()
                    counts[:, language] += _get_lattice(self.pieces).expected_counts(
                        rows["word"], weights, probabilities
                    )
            nonzero_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
            )

        totals = (
            word_counts_df.mapInArrow(compute_expected_counts, "cell long, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        counts = np.zeros_like(self.probabilities)
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=0), 1)
        return LanguageModel(
            self.languages,
            self.pieces,
            (1 - SMOOTHING) * frequencies + SMOOTHING / len(self.pieces),
        )


def _sample_per_language(
    labelled_df: DataFrame,
    languages: Sequence[str],
    doc_counts: Sequence[int],
    limit: int,
) -> DataFrame:
    """Return the ``text`` and ``language`` index of the ``limit`` rows with the lowest hashes in each language.

    A hash threshold prefilters rows at the scan, so only about twice the limit need to be ranked.
    """
    language_index = array_position(lit(list(languages)), col("lang")) - 1
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    hashed_df = labelled_df.select(
        language_index.alias("language"), sample_key.alias("draw"), "text"
    )
    candidates_df = hashed_df.where(
        col("draw") * lit(list(doc_counts))[col("language")] <= 2 * limit + 20
    ).distinct()
    rank = row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    return (
        candidates_df.withColumn("rank", rank)
        .where(col("rank") <= limit)
        .repartition(cores(labelled_df))
    )


@lru_cache(maxsize=1)
def _get_lattice(pieces: tuple[bytes, ...]) -> Lattice:
    return Lattice(pieces)


@lru_cache(maxsize=1)
def _get_word_score_cache(model: LanguageModel) -> WordCache:
    def score_words(tokens: pa.Array) -> pa.Array:
        scores = _get_lattice(model.pieces).log_likelihoods(tokens, model.probabilities)
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), len(model.languages)
        )

    return WordCache(score_words)
