"""Toxicity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Each text's score is a weighted sum of sparse features, and the model has an increasing threshold
between each pair of adjacent grades: ``P(grade > k) = sigmoid(score - threshold[k])``. Severity is
the expected grade under that distribution. With grades 0 and 1 it is the probability of toxicity.

Features are words and their prefixes (stems), which let inflected forms share a weight. A feature's
value is the square root of its rate in the text, so a long text is not flagged for a single word.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.documents import deduplicate_by_doc_id, let, select_texts, words
from wordloom.llm.sampling import bounded_sample
from wordloom.plans.scratch import Scratch

STEM_LENGTHS = (3, 5, 7)

# Rates are per _RATE_WORDS words, smoothed by adding _SMOOTHING_WORDS to the text's word count.
_RATE_WORDS = 300
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with feature ``weights``, sorted ``grades`` and ``thresholds`` between them."""

    weights: Mapping[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[float, ...]

    def severity(self, text: Column | str) -> Column:
        """Return a text's expected grade, using all its words. Null text is treated as empty."""

        def expected_grade(score: Column) -> Column:
            steps = zip(self.thresholds, np.diff(self.grades).tolist())
            terms = (
                increment / (1 + F.exp(threshold - score))
                for threshold, increment in steps
            )
            return sum(terms, F.lit(float(self.grades[0])))

        return let(let(words(F.coalesce(text, F.lit(""))), self._score), expected_grade)

    def is_toxic(self, severity: Column) -> Column:
        """Return whether ``severity`` is closer to any higher grade than to the lowest."""
        return severity > sum(self.grades[:2]) / 2 if self.thresholds else F.lit(False)

    def _score(self, all_words: Column) -> Column:
        if not self.weights:
            return F.lit(0.0)
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )

        def weighted_sum(matches: Column) -> Column:
            def add_feature(acc: Column, feature: Column) -> Column:
                count = F.size(matches) - F.size(F.array_remove(matches, feature))
                return acc + weights[feature] * _feature_value(count, F.size(all_words))

            return F.aggregate(F.array_distinct(matches), F.lit(0.0), add_feature)

        # Prefilter: a word can only match a weighted feature if they share a prefix.
        prefixes = sorted({name.rstrip()[: STEM_LENGTHS[0]] for name in self.weights})
        candidates = F.filter(
            all_words, lambda word: F.substring(word, 1, STEM_LENGTHS[0]).isin(prefixes)
        )
        return let(
            F.filter(
                let(candidates, _extract_features),
                lambda name: name.isin(*self.weights),
            ),
            weighted_sum,
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 1_000,
    penalty: float = 0.3,
    iterations: int = 1_000,
) -> SeverityModel:
    """Fit a severity model to the documents graded in the ``grade_col`` column of ``labels``.

    Grades are a small set of ordered numbers, and the lowest means non-toxic. At most ``max_rows``
    labelled documents are sampled by id hash. Spark counts their features and selects the
    ``max_features`` most associated with high grades; only that sparse matrix is collected to the
    driver. Weights are non-negative, so benign words never offset toxic ones, and the L1
    ``penalty`` keeps most weights at zero.

    Labels with a null id, a null grade or no matching document are ignored. A document with several
    labels gets the highest. With no labels or only one distinct grade, the model flags nothing.
    """
    doc_grades = labels.select(
        "doc_id", F.col(grade_col).cast("double").alias("grade")
    ).dropna()
    doc_grades = doc_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    texts = select_texts(deduplicate_by_doc_id(docs))
    sampled_labels = bounded_sample(
        doc_grades.join(texts, "doc_id", "left_semi"), "doc_id", max_rows
    )
    with Scratch() as scratch:
        sample = scratch.store(texts.join(F.broadcast(sampled_labels), "doc_id"))
        doc_ids, sample_grades = _collect_sorted_columns(
            sample.select("doc_id", "grade")
        )
        grades, ranks = np.unique(sample_grades, return_inverse=True)
        if len(grades) < 2:
            return SeverityModel({}, (), tuple(grades.tolist()) or (0.0,))
        sample = sample.withColumn("words", words("text"))
        feature_names = _select_features(sample, sample_grades, max_features)
        entry_doc_ids, feature_indices, values = _collect_sorted_columns(
            _build_feature_matrix(sample, feature_names)
        )
    matrix = np.searchsorted(doc_ids, entry_doc_ids), feature_indices, values
    weights, thresholds = _maximise_likelihood(
        *matrix, ranks, len(feature_names), penalty, iterations
    )
    nonzero_weights = {
        name: weight
        for name, weight in zip(feature_names, weights.tolist())
        if weight > 0
    }
    return SeverityModel(
        nonzero_weights, tuple(thresholds.tolist()), tuple(grades.tolist())
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, expected ``severity`` and ``toxic`` for every row, without a shuffle.

    Rows are scored independently, so duplicate rows and null ids are preserved. Null and empty
    texts are scored as having no features, and long texts are not truncated. Other columns are
    ignored, and empty input gives empty output.
    """
    scored = docs.select("doc_id", model.severity("text").alias("severity"))
    return scored.withColumn("toxic", model.is_toxic(F.col("severity")))


def remove_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags. Rows exactly at the cutoff are kept."""
    return docs.where(~model.is_toxic(model.severity("text")))


def _extract_features(all_words: Column) -> Column:
    """Return every word and its stems. A trailing space distinguishes whole words from stems."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter(all_words, lambda word: F.length(word) >= length)
        return F.transform(eligible_words, lambda word: F.substring(word, 1, length))

    whole_words = F.transform(all_words, lambda word: F.concat(word, F.lit(" ")))
    return F.concat(whole_words, *map(extract_stems, STEM_LENGTHS))


def _feature_value(count: Column, n_words: Column) -> Column:
    return F.sqrt(count / (n_words + _SMOOTHING_WORDS) * _RATE_WORDS)


def _select_features(
    sample: DataFrame, sample_grades: np.ndarray, max_features: int
) -> list[str]:
    """Select the features most overrepresented in documents above any grade, ranked by z-score."""

    def z_score_above(grade: float) -> Column:
        base_rate = float(np.mean(sample_grades > grade))
        excess_count = F.count_if(F.col("grade") > grade) - base_rate * F.count("*")
        return excess_count / F.sqrt(base_rate * (1 - base_rate) * F.count("*"))

    max_z_score = F.greatest(
        F.lit(0.0), *map(z_score_above, np.unique(sample_grades)[:-1].tolist())
    )
    distinct_features = F.explode(
        F.array_distinct(_extract_features(F.col("words")))
    ).alias("name")
    features = sample.select("grade", distinct_features).groupBy("name")
    features = features.agg(max_z_score.alias("excess"), F.count("*").alias("n"))
    top_features = (
        features.where("n > 1 AND excess > 0")
        .orderBy(F.desc("excess"), "name")
        .limit(max_features)
    )
    return [row.name for row in top_features.collect()]


def _build_feature_matrix(sample: DataFrame, feature_names: list[str]) -> DataFrame:
    """Build the sparse feature matrix as rows of (``doc_id``, feature index, value)."""
    exploded_features = F.explode(_extract_features(F.col("words"))).alias("name")
    matches = sample.select("doc_id", F.size("words").alias("n_words"), "words")
    matches = matches.select("doc_id", "n_words", exploded_features).where(
        F.col("name").isin(feature_names)
    )
    counts = matches.groupBy("doc_id", "n_words", "name").count()
    feature_index = (
        F.array_position(F.split(F.lit(",".join(feature_names)), ","), F.col("name"))
        - 1
    )
    return counts.select(
        "doc_id", feature_index, _feature_value(F.col("count"), F.col("n_words"))
    )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect a bounded numeric DataFrame as column arrays, sorting rows for a reproducible fit."""
    renamed = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    columns = [np.asarray(column) for column in renamed.toArrow().columns]
    order = np.lexsort(columns[::-1])
    return [column[order] for column in columns]


def _maximise_likelihood(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    n_features: int,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds using accelerated projected gradient descent.

    Each parameter's step size is the inverse of a curvature bound, so no tuning is needed.
    """
    n_rows, n_thresholds = len(ranks), ranks.max()
    row_curvatures = (
        (np.bincount(row_indices, values, n_rows) + 1) * min(n_thresholds, 2) / 4
    )
    step_sizes = 1 / (
        np.bincount(feature_indices, values * row_curvatures[row_indices], n_features)
        + 1e-9
    )
    counts = np.bincount(ranks)
    cum_counts = np.cumsum(counts)[:-1]
    params = prev_params = np.concatenate(
        [np.zeros(n_features), np.log(cum_counts / (n_rows - cum_counts))]
    )
    for iteration in range(iterations):
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
        weights = lookahead[:n_features]
        thresholds = np.sort(lookahead[n_features:])
        scores = np.bincount(row_indices, values * weights[feature_indices], n_rows)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        widths = np.clip(np.diff(edges), 1e-6, 300)
        # The probability of a grade is sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
        prob_above = (1 + np.tanh((scores - edges[ranks + 1]) / 2)) / 2
        prob_below = (1 + np.tanh((edges[ranks] - scores) / 2)) / 2
        width_grads = counts / np.expm1(widths)
        width_curvatures = 2 * counts / widths**2
        weight_grads = np.bincount(
            feature_indices, values * (prob_above - prob_below)[row_indices], n_features
        )
        lower_edge_grads = (np.bincount(ranks, prob_below) + width_grads)[1:]
        threshold_grads = (
            lower_edge_grads - (np.bincount(ranks, prob_above) + width_grads)[:-1]
        )
        weights = np.maximum(weights - step_sizes * (weight_grads + penalty), 0)
        thresholds = thresholds - threshold_grads / (
            row_curvatures.sum() + width_curvatures[1:] + width_curvatures[:-1]
        )
        prev_params = params
        params = np.concatenate([weights, np.sort(thresholds)])
    return params[:n_features], params[n_features:]
