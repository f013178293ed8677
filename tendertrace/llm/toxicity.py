"""Score toxicity by a k-nearest-neighbour vote over labelled examples, which are also returned as evidence.

Over the full vocabulary, similarity reflects language and topic rather than a few toxic words. So, as is
usual for nearest-neighbour classifiers (Yang and Pedersen, 1997), feature selection keeps the words whose
frequency differs significantly between the labels, and each word's IDF is scaled by its effect size.
Words too rare to be significant alone can be pooled by stem. Text length is an extra dimension, which no
other text shares: without it, a long text with one occurrence of a word would have the same unit vector as
a text full of that word. Cosine similarities and nearest neighbours are exact in this feature space.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.execution import pin_as_table
from tendertrace.llm.arrays import (
    to_list_array,
    factorize,
    parent_indices,
    lookup_indices,
    list_lengths,
)
from tendertrace.llm.block_max import BlockMaxIndex
from tendertrace.llm.sampling import sample_rows, sample_texts
from tendertrace.llm.tasks import (
    apply_arrow_udf,
    sanitize_text,
    with_computed_columns,
    with_struct_fields,
)
from tendertrace.llm.words import tokenize_lowercase

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
N_NEIGHBOURS = 15
THRESHOLD = 0.7
# G-test critical value: a word independent of the label exceeds it with probability 1e-5.
MIN_G_STATISTIC = 19.5
# In a large sample even common words are significant, so also require a minimum odds ratio.
MIN_ODDS_RATIO = 3.0
# A stem is a fixed-length word prefix, followed by a marker that cannot occur in a word.
STEM_LENGTHS, STEM_MARK = (5, 7), "-"
# Weight of a text's log-scaled word count, as a fraction of the median feature weight.
BULK_WEIGHT = 0.15
# Weight of a prior vote for "not toxic", which distant neighbours cannot outweigh.
DOUBT = 1.0
# Examples are near-duplicates if the MinHash of their word shingles matches under any of these seeds.
COPY_SEEDS, COPY_RUN = 3, 5
PREDICTION_SCHEMA = "score double, predicted int, evidence array<struct<doc_id long, toxic int, cosine double>>"


@dataclass(frozen=True)
class TermSpace:
    """A sorted vocabulary of words and stems, with the weight applied to each term's log-scaled frequency.

    Each word in a text matches at most one term.
    """

    words: pa.Array
    weights: np.ndarray

    def vectors(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's sparse unit vector as lists of term ids and weights, omitting the length dimension."""
        words = tokenize_lowercase(texts, WORD_CHARACTERS)
        matched_terms = self._terms_of(words.values)
        stride = len(self.words) + 1
        text_term_keys, counts = np.unique(
            (parent_indices(words) * stride + matched_terms)[matched_terms >= 0],
            return_counts=True,
        )
        text_indices, term_ids = np.divmod(text_term_keys, stride)
        term_weights = (1 + np.log(counts)) * self.weights[term_ids]
        length_weights = (
            (1 + np.log(list_lengths(words)[text_indices]))
            * BULK_WEIGHT
            * (np.median(self.weights) if len(self.words) else 0)
        )
        norm = np.sqrt(
            np.bincount(text_indices, term_weights**2)[text_indices] + length_weights**2
        )
        n_terms = np.bincount(text_indices, minlength=len(texts))
        return [
            to_list_array(term_ids, n_terms),
            to_list_array(term_weights / norm, n_terms),
        ]

    def _terms_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id, matched exactly or by stem, or -1 if it is out of vocabulary."""
        word_ids, unique_words = factorize(words)
        stems = (
            pc.utf8_replace_slice(unique_words, n, np.iinfo(np.int32).max, STEM_MARK)
            for n in STEM_LENGTHS
        )
        return np.max(
            [lookup_indices(self.words, form) for form in (unique_words, *stems)],
            axis=0,
        )[word_ids]


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration that maps their vote to a probability."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        max_chars: int = 48_000_000,
        neighbours: int = N_NEIGHBOURS,
        min_g_statistic: float = MIN_G_STATISTIC,
    ) -> "ToxicityModel":
        """Fit on ``docs`` (integer ``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

        Training samples at most ``max_examples`` labelled texts and ``max_chars`` characters, which bounds
        the size of the broadcast index. Document frequencies come from all of ``docs``. Null ids and
        labels are skipped, duplicates count once per label, and with no examples every text scores 0.5.
        """
        examples = _sample_examples(docs, labels, max_examples, max_chars)
        label_counts = dict(examples.groupBy("toxic").count().collect())
        n_clean = label_counts.get(0, 0)
        n_toxic = label_counts.get(1, 0)
        space = _with_idf(
            _select_features(examples, n_clean, n_toxic, min_g_statistic), docs
        )
        model = cls(space, *_build_index(examples, space), neighbours)
        slope, intercept = _fit_platt_scaling(*_leave_one_out_votes(examples, model))
        return replace(model, slope=slope, intercept=intercept)

    def judge(self, texts: pa.Array) -> list:
        """Score each text and return the fields of `PREDICTION_SCHEMA`."""
        terms, weights = self.space.vectors(texts)
        neighbour_counts = np.zeros(len(texts), np.int64)
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for row in np.flatnonzero(list_lengths(terms)):
            query = terms[row].values.to_numpy(), weights[row].values.to_numpy()
            results.append(self.index.nearest(*query, self.neighbours))
            neighbour_counts[row] = len(results[-1][0])
        neighbour_indices, cosines = map(np.concatenate, zip(*results))
        fields = {
            "doc_id": self.doc_ids[neighbour_indices],
            "toxic": self.labels[neighbour_indices],
            "cosine": cosines,
        }
        evidence = to_list_array(
            pa.record_batch(fields).to_struct_array(), neighbour_counts
        )
        vote = _weighted_vote(
            parent_indices(evidence),
            self.labels[neighbour_indices],
            cosines,
            len(texts),
        )
        score = _sigmoid(self.slope * vote + self.intercept)
        return [score, score >= THRESHOLD, evidence]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the columns ``score``, ``predicted`` (1 if the score is at least `THRESHOLD`) and ``evidence``.

    ``evidence`` lists the nearest examples, nearest first, with ties in the index's fixed order. A text with no
    vocabulary terms, such as a null or empty one, has no evidence and is scored as a vote for "not toxic".
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model, text_col))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving all columns."""
    return docs.filter(_predict_toxicity(docs, model, text_col)["predicted"] == 0)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_arrow_udf(
        docs.sparkSession,
        sanitize_text(text_col),
        PREDICTION_SCHEMA,
        lambda texts: broadcast_model.value.judge(texts),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_chars: int
) -> DataFrame:
    """Sample labelled texts and add ``words``. Drop near-duplicates, which would inflate their words' significance."""
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    labelled = texts.join(
        F.broadcast(pin_as_table(sample_rows(valid_labels, max_examples))), "doc_id"
    )
    sample = sample_texts(labelled, max_examples, max_chars)
    tokenized = with_computed_columns(
        sample,
        "text",
        "words array<string>",
        lambda batch: [tokenize_lowercase(batch, WORD_CHARACTERS)],
    )

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - COPY_RUN, F.lit(0)))
    shingle_hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            "toxic", *(F.get("words", start + n) for n in range(COPY_RUN))
        ),
    )
    signatures = {
        f"signature_{seed}": F.expr(
            f"array_min(transform(runs, run -> xxhash64(run, {seed})))"
        )
        for seed in range(COPY_SEEDS)
    }
    shingled = tokenized.withColumns(
        {"runs": shingle_hashes, "example": F.xxhash64("doc_id", "toxic", "text")}
    )
    minhashed = pin_as_table(shingled.withColumns(signatures).drop("runs"))
    deduplicated = minhashed.select("example", *signatures)
    for signature in signatures:
        deduplicated = (
            deduplicated.groupBy(signature)
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )
    return minhashed.join(
        F.broadcast(pin_as_table(deduplicated.select("example"))),
        "example",
        "left_semi",
    )


def _select_features(
    examples: DataFrame, n_clean: int, n_toxic: int, min_g_statistic: float
) -> TermSpace:
    """Select the words and stems that pass a G-test against the label, weighted by their absolute log odds ratio."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(
            F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    n = n_clean + n_toxic
    cell_terms = sum_xlogx(toxic, clean, n_toxic - toxic, n_clean - clean, n)
    g_statistic = 2 * (
        cell_terms - sum_xlogx(toxic + clean, n - toxic - clean, n_toxic, n_clean)
    )
    log_odds = F.abs(
        F.log(
            (toxic + 0.5)
            / (n_toxic - toxic + 0.5)
            / (clean + 0.5)
            * (n_clean - clean + 0.5)
        )
    )
    stems = (
        F.expr(
            f"transform(filter(words, word -> length(word) >= {n}), word -> left(word, {n}) || '{STEM_MARK}')"
        )
        for n in STEM_LENGTHS
    )
    significant = (
        examples.select("toxic", F.array_distinct("words").alias("words"))
        .select(
            "toxic",
            F.explode(F.array_distinct(F.concat("words", *stems))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
        .filter((g_statistic >= min_g_statistic) & (F.exp(log_odds) >= MIN_ODDS_RATIO))
        .select("word", log_odds.alias("weight"), g_statistic.alias("evidence"))
        .toArrow()
        .sort_by("word")
    )
    features = significant.filter(
        _resolve_overlapping_terms(
            significant["word"].to_pylist(), significant["evidence"].to_pylist()
        )
    )
    return TermSpace(
        features["word"].combine_chunks().cast(pa.large_string()),
        features["weight"].to_numpy(),
    )


def _resolve_overlapping_terms(terms: list[str], g_statistics: list[float]) -> pa.Array:
    """Return a mask of terms to keep. If terms overlap, prefer the higher G statistic, then the more specific term."""
    score_by_term = dict(zip(terms, g_statistics))
    selected_terms, excluded_stems = set(), set()
    for term in sorted(
        terms,
        key=lambda term: (-score_by_term[term], term.endswith(STEM_MARK), -len(term)),
    ):
        base_term = term.removesuffix(STEM_MARK)
        stems = {base_term[:n] + STEM_MARK for n in STEM_LENGTHS if len(base_term) >= n}
        if term not in excluded_stems and selected_terms.isdisjoint(stems):
            selected_terms.add(term)
            excluded_stems |= stems
    return pa.array([term in selected_terms for term in terms], pa.bool_())


def _with_vectors(df: DataFrame, space: TermSpace) -> DataFrame:
    broadcast_space = df.sparkSession.sparkContext.broadcast(space)
    return with_computed_columns(
        df,
        "text",
        "terms array<long>, weights array<double>",
        lambda texts: broadcast_space.value.vectors(texts),
    )


def _with_idf(space: TermSpace, docs: DataFrame) -> TermSpace:
    # Append a sentinel term to every document to get the total document count in the same pass.
    sentinel_id = len(space.words)
    terms = _with_vectors(docs.select("text"), space).select(
        F.explode(F.array_append("terms", sentinel_id)).alias("term")
    )
    counts = terms.groupBy("term").count().toArrow()
    doc_freqs = np.bincount(
        counts["term"].to_numpy(), counts["count"].to_numpy(), sentinel_id + 1
    )
    return TermSpace(
        space.words,
        space.weights
        * (1 + np.log((1 + doc_freqs[sentinel_id]) / (1 + doc_freqs[:sentinel_id]))),
    )


def _build_index(
    examples: DataFrame, space: TermSpace
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Build the block-max index, ordering examples by their highest-weighted term to tighten the block bounds."""
    table = (
        _with_vectors(examples, space)
        .filter("size(terms) > 0")
        .select(
            "example",
            "doc_id",
            "toxic",
            "terms",
            "weights",
            F.expr("array_max(arrays_zip(weights, terms)) AS top"),
        )
        .selectExpr("*", "top.terms AS top_term", "top.weights AS top_weight")
        .toArrow()
        .sort_by(
            [(name, "ascending") for name in ("top_term", "top_weight", "example")]
        )
    )
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    index = BlockMaxIndex(
        parent_indices(terms),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        len(space.words),
    )
    return index, table["doc_id"].to_numpy(), table["toxic"].to_numpy()


def _leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's vote and label, excluding the example from its own neighbours."""
    scored = score_toxicity(examples, replace(model, neighbours=model.neighbours + 1))
    neighbours_expr = F.slice(
        F.expr("filter(evidence, other -> other.doc_id <> doc_id)"), 1, model.neighbours
    )
    table = (
        scored.select("example", "toxic", neighbours_expr.alias("others"))
        .toArrow()
        .sort_by("example")
    )
    neighbours = table["others"].combine_chunks()
    _, labels, cosines = (field.to_numpy() for field in neighbours.flatten().flatten())
    return (
        _weighted_vote(parent_indices(neighbours), labels, cosines, len(table)),
        table["toxic"].to_numpy(),
    )


def _weighted_vote(
    text_indices: np.ndarray, labels: np.ndarray, cosines: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the smoothed fraction of each text's neighbours that are toxic, weighted by squared cosine similarity."""
    return np.bincount(text_indices, labels * cosines**2, n_texts) / (
        np.bincount(text_indices, cosines**2, n_texts) + DOUBT
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling. Smoothed targets keep them finite if the classes are separable."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    while True:
        scores = _sigmoid(design @ coefficients)
        step = (
            np.linalg.pinv(design.T * (scores * (1 - scores)) @ design, 1e-10)
            @ design.T
            @ (targets - scores)
        )
        max_logit_change = np.abs(design @ step).max(initial=0)
        if max_logit_change < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
        # Damp the Newton step to prevent overshooting.
        coefficients += step * np.log1p(max_logit_change) / max_logit_change


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
