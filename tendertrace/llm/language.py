"""Word-level language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams, using the longest n-gram length that has a match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.arrays import factorize, parent_indices, lookup_indices
from tendertrace.llm.sampling import sample_texts
from tendertrace.llm.tasks import sanitize_text, with_computed_columns
from tendertrace.llm.words import character_ngrams, tokenize_lowercase

UNDETERMINED = "und"
WORD_CHARACTERS = r"[\p{L}\p{M}]"
NGRAM_LENGTHS = (4, 3, 2, 1)
# Pseudocount for features unseen in a language, relative to the total count of the largest language.
SMOOTHING_COUNT = 0.1


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse mapping from ``features`` to per-language gains (log frequency minus the unseen-feature baseline)."""

    features: pa.Array
    gains: pa.Array

    def mean_gains(
        self, feature_lists: pa.Array, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's mean gain per language over its known features, and a mask of lists that have any."""
        feature_indices = lookup_indices(self.features, feature_lists.values)
        list_indices = parent_indices(feature_lists)[feature_indices >= 0]
        entries = self.gains.take(feature_indices[feature_indices >= 0])
        language, gain = (field.to_numpy() for field in entries.flatten().flatten())
        sums = np.bincount(
            list_indices[parent_indices(entries)] * n_languages + language,
            gain,
            len(feature_lists) * n_languages,
        )
        n_known = np.bincount(list_indices, minlength=len(feature_lists))
        return (
            sums.reshape(-1, n_languages) / np.maximum(n_known, 1)[:, None],
            n_known > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Backoff model whose ``levels`` hold the word frequency table, then n-gram tables from longest to shortest."""

    languages: list[str]
    levels: list[FrequencyTable]

    @classmethod
    def fit(
        cls, docs: DataFrame, max_docs: int = 20_000, max_chars: int = 6_000_000
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, dropping duplicates and rows where either is null.

        The sample budget of ``max_docs`` whole texts and ``max_chars`` characters is split equally across
        languages. The vocabulary is not pruned, so these limits also bound the size of the broadcast model.
        """
        labelled = docs.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        ).dropna()
        sample = sample_texts(labelled, max_docs, max_chars, by="lang")
        languages = sorted(
            row["lang"] for row in sample.select("lang").distinct().collect()
        )
        language_index = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )

        words = with_computed_columns(
            sample, "text", "words array<string>", lambda texts: [_tokenize(texts)]
        )
        word_counts = (
            words.select(
                language_index.alias("language"), F.explode("words").alias("word")
            )
            .groupBy("language", "word")
            .count()
        )
        ngram_columns = [f"grams_{n}" for n in NGRAM_LENGTHS]
        with_ngrams = with_computed_columns(
            word_counts,
            "word",
            ", ".join(f"{name} array<string>" for name in ngram_columns),
            lambda batch: [character_ngrams(batch, n) for n in NGRAM_LENGTHS],
        )
        counts = (
            with_ngrams.select(
                "language",
                "count",
                F.posexplode(F.array(F.array("word"), *ngram_columns)).alias(
                    "level", "all"
                ),
            )
            .select("level", F.explode("all").alias("feature"), "language", "count")
            .groupBy("level", "feature", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        return cls(
            languages,
            [
                _build_frequency_table(counts.filter(pc.field("level") == n))
                for n in range(1 + len(ngram_columns))
            ],
        )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        words = _tokenize(texts)
        word_codes, unique_words = factorize(words.values)
        doc_indices = parent_indices(words)
        sums = np.stack(
            [
                np.bincount(doc_indices, gains[word_codes], len(texts))
                for gains in self._word_gains(unique_words)
            ],
            axis=1,
        )
        # Words are not independent, so confidence grows only with the square root of the word count.
        logits = (
            sums
            / np.sqrt(np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1))[
                :, None
            ]
        )
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return [
            np.where(
                has_letter, np.array(self.languages)[sums.argmax(axis=1)], UNDETERMINED
            ),
            score * has_letter,
        ]

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self.languages), len(words)))
        unscored_indices = np.arange(len(words))
        for n, level in zip((None, *NGRAM_LENGTHS), self.levels):
            unscored_words = words.take(unscored_indices)
            feature_lists = (
                character_ngrams(unscored_words, n)
                if n
                else pa.LargeListArray.from_arrays(
                    np.arange(len(unscored_words) + 1), unscored_words
                )
            )
            means, has_match = level.mean_gains(feature_lists, len(self.languages))
            gains[:, unscored_indices] = means.T
            unscored_indices = unscored_indices[~has_match]
        return gains


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, replacing any existing columns with those names.

    Texts that are null or have no letters get `UNDETERMINED` with score 0, as do all texts if the model
    has no languages. Ties, such as for an unseen script, resolve to the first language by name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        text_column,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    return tokenize_lowercase(texts, WORD_CHARACTERS)


def _build_frequency_table(counts: pa.Table) -> FrequencyTable:
    counts = counts.sort_by([("feature", "ascending"), ("language", "ascending")])
    feature_codes, features = factorize(
        counts["feature"].combine_chunks().cast(pa.large_string())
    )
    language = counts["language"].to_numpy()
    count = counts["count"].to_numpy()
    language_totals = np.bincount(language, count, 1)
    gain = np.log(
        count / language_totals[language] * language_totals.max() / SMOOTHING_COUNT
    )
    entries = pa.record_batch(
        {"language": language.astype(np.int32), "gain": gain.astype(np.float32)}
    ).to_struct_array()
    return FrequencyTable(
        features,
        pa.LargeListArray.from_arrays(
            np.searchsorted(feature_codes, np.arange(len(features) + 1)), entries
        ),
    )
