"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalised TF-IDF vector of hashed letter n-grams. Spherical k-means fits several
centroids per language, so that different styles and scripts are not averaged together. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if the distance exceeds a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.llm.corpus import extract_text_fields, iter_texts
from rideshed.llm.hashing import (
    GOLDEN_RATIO_MULTIPLIER,
    SPLITMIX_MULTIPLIER,
    letter_codes,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 14
N_FEATURES = 2**FEATURE_BITS
K_MEANS_ITERATIONS = 12
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, n_features int"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram feature indices and their counts. Both are empty if the text has no letters."""
    codes = letter_codes(text)
    ngrams = [codes if len(codes) > 1 else codes[:0]]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] + 1) * SPLITMIX_MULTIPLIER + codes[length:])
    counts = np.bincount(
        (np.concatenate(ngrams) * GOLDEN_RATIO_MULTIPLIER >> 64 - FEATURE_BITS).view(
            np.int64
        )
    )
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and their L2-normalised TF-IDF weights."""
    features, counts = ngram_counts(text)
    weights = (1 + np.log(counts)) * idf[features]
    return features, weights / np.linalg.norm(weights)


def spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids. The input must be unit vectors in random order."""
    centroids = vectors[:k]
    for _ in range(K_MEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            vectors.dtype
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``centroids`` has one column per entry in ``languages``.

    Short texts are far from every centroid, so ``radii`` stores each language's maximum accepted cosine
    distance as a function of log2 of the text's feature count.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[str, np.ndarray]

    def predict(self, text: str) -> tuple[str, float, bool, int]:
        features, weights = tf_idf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features), len(features)
        similarities = weights @ self.centroids[features]
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        radius = (
            np.interp(np.log2(len(features)), *self.radii[language])
            if language in self.radii
            else 1
        )
        return language, score, bool(1 - score > radius), len(features)


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    min_score_ratio: float = 0.35,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Centroids are fitted on a deterministic sample of at most ``sample_per_language`` distinct texts. Document
    frequencies and rejection thresholds use all rows: a text is rejected if its cosine similarity is below
    ``min_score_ratio`` times the mean for labelled texts with the same predicted language and a similar size.
    """
    labelled_df = labelled_df.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("lot", "ascending"), ("text", "ascending")])["text"][
            :sample_per_language
        ]
        vectors = np.zeros((len(texts), N_FEATURES), np.float32)
        for vector, text in zip(vectors, iter_texts(texts)):
            vector.put(*tf_idf(text, idf))
        centroids = spherical_k_means(vectors, centroids_per_language)
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    sample_df = _sample_by_language(labelled_df, sample_per_language)
    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid array<float>")
        .collect()
    )
    centroids = (
        np.array([row.centroid for row in centroid_rows])
        .reshape(-1, N_FEATURES)
        .T.copy()
    )
    model = LanguageModel(idf, [row.lang for row in centroid_rows], centroids, radii={})
    return replace(
        model,
        radii=_fit_rejection_radii(
            identify_languages(labelled_df, model), min_score_ratio
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``n_features``, using only the full ``text``.

    Rejected texts still report their nearest language, with ties broken by name. Texts that are null or have no
    letters get ``und``, score 0 and are rejected. A model with no languages predicts ``und`` for every text and
    rejects only those same texts. Rows are classified independently, and existing output columns are overwritten.
    """
    return docs.withColumns(
        extract_text_fields(
            "text", PREDICTION_SCHEMA, lambda texts: map(model.predict, texts)
        )
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, unchanged."""
    return docs.filter(
        ~extract_text_fields(
            "text", PREDICTION_SCHEMA, lambda texts: map(model.predict, texts)
        )["rejected"]
    )


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for text in iter_texts(batch["text"]):
                n_docs[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(n_docs), "n_docs": n_docs[n_docs > 0]}
        )

    partition_counts_df = labelled_df.select("text").mapInArrow(
        count_documents, "feature long, n_docs long"
    )
    frequencies = np.zeros(N_FEATURES)
    for feature, n_docs in (
        partition_counts_df.groupBy("feature").sum("n_docs").collect()
    ):
        frequencies[feature] = n_docs
    # Every text contains the word boundary feature, so the maximum frequency equals the document count.
    return 1 + np.log((1 + frequencies.max()) / (1 + frequencies))


def _sample_by_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts per language, and at least one, by lowest text hash (``lot``)."""
    hashed_df = labelled_df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    thresholds = (
        hashed_df.groupBy("lang")
        .agg(F.greatest(sample_size / F.approx_count_distinct("lot"), F.min("lot")))
        .collect()
    )
    threshold_map = F.create_map(*(F.lit(value) for row in thresholds for value in row))
    return hashed_df.filter(
        F.col("lot") <= threshold_map.cast("map<string, double>")[F.col("lang")]
    ).distinct()


def _fit_rejection_radii(
    predictions_df: DataFrame, min_score_ratio: float
) -> dict[str, np.ndarray]:
    log_size = F.log2("n_features")
    buckets_df = predictions_df.groupBy("lang_pred", F.floor(log_size)).agg(
        F.round(F.avg(log_size), 6), F.round(F.avg("score"), 6)
    )
    curves: dict[str, list] = {}
    for language, _, log_features, mean_score in sorted(buckets_df.collect()):
        # Below the smallest bucket, assume that similarity scales with the square root of the feature count.
        curve = curves.setdefault(
            language, [(0, 1 - min_score_ratio * mean_score / 2 ** (log_features / 2))]
        )
        curve.append((log_features, 1 - min_score_ratio * mean_score))
    return {language: np.array(curve).T for language, curve in curves.items()}
