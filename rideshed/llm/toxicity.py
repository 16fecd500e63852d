"""Toxicity scoring of deobfuscated text.

The scorer is a sparse logistic model. Its features (cues) are words and word prefixes with non-negative weights, so
benign words never offset an insult. Length lowers the score slightly, since long texts contain cues by chance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint, checkpoint_as_table
from rideshed.llm.corpus import extract_text_fields
from rideshed.llm.deobfuscation import Decoder, count_ngrams
from rideshed.llm.ngram_table import NgramTable

STEM_LENGTHS = (4, 5, 6, 7)
PARAGRAPH_WORDS = 100
L1_PENALTY, L2_PENALTY = 1.0, 2.0
# Training cost of a false negative relative to a false positive.
FALSE_NEGATIVE_COST = 3
# In a cue's score floor, each clean example with the cue, plus one pseudocount, counts as this many toxic examples.
DOUBTS = 10
STEPS, FIRST_STEP = 600, 0.3
SCORE_SCHEMA = "score double, cues array<string>"


def extract_cues(words: Iterable[str]) -> set[str]:
    """Return the distinct words and their prefixes, which end in a hyphen and generalise to unseen inflections."""
    distinct_words = set(words)
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in distinct_words
        if len(word) > length
    }
    return distinct_words.union([stem + "-" for stem in stems])


def _length_feature(n_words: int | np.ndarray) -> np.ndarray:
    return np.log1p(n_words / PARAGRAPH_WORDS)


def _sigmoid(log_odds: float | np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class Cue(NamedTuple):
    """A cue's log-odds weight and the minimum score of any text that contains it."""

    weight: float
    floor: float


@dataclass(frozen=True)
class ToxicityModel:
    """The n-grams of the character language model and the log-odds weights of the scorer.

    ``decoder`` and ``score`` need the n-grams in memory; ``score_toxicity`` also works when they are a table.
    """

    ngrams: dict[str, int] | NgramTable
    cues: dict[str, Cue] = field(default_factory=dict)
    intercept: float = 0.0
    length_weight: float = 0.0

    def __reduce__(self) -> tuple:
        """Pickle the fields only; each task builds its own decoder."""
        return ToxicityModel, (
            self.ngrams,
            self.cues,
            self.intercept,
            self.length_weight,
        )

    @cached_property
    def decoder(self) -> Decoder:
        if isinstance(self.ngrams, NgramTable):
            raise TypeError(
                "the language model is too large for one process; use score_toxicity"
            )
        return Decoder(self.ngrams)

    @cached_property
    def _beginnings(self) -> set[str]:
        return {cue[: STEM_LENGTHS[0]] for cue in self.cues}

    def score(self, text: str) -> tuple[float, list[str]]:
        return self.score_words(self.decoder.restore(text))

    def score_words(self, words: list[str]) -> tuple[float, list[str]]:
        prefixes = self._beginnings
        prefix_len = STEM_LENGTHS[0]
        matched = sorted(
            self.cues.keys()
            & extract_cues(
                [word for word in set(words) if word[:prefix_len] in prefixes]
            )
        )
        cues = [self.cues[name] for name in matched]
        log_odds = (
            self.intercept
            + self.length_weight * _length_feature(len(words))
            + sum(cue.weight for cue in cues)
        )
        return max([float(_sigmoid(log_odds)), *(cue.floor for cue in cues)]), matched


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_cues: int = 5000
) -> ToxicityModel:
    """Fit the language model on all ``docs`` and train the scorer on ``labels`` (``doc_id``, ``toxic``).

    The scorer is fitted on a deterministic sample of at most ``max_examples`` labelled ids, and selects from the
    ``max_cues`` cues most associated with toxicity. Null labels and ids are ignored, conflicting labels resolve to
    toxic, and duplicate texts count once. Without toxic examples every text scores near 0.
    """
    ngrams = count_ngrams(docs)
    base_model = ToxicityModel(
        NgramTable(ngrams) if isinstance(ngrams, Checkpoint) else ngrams
    )

    def extract_features(words: list[str]) -> tuple:
        return len(words), list(extract_cues(words))

    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = checkpoint(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sample.for_join(), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    examples = _with_deobfuscated_fields(
        texts, base_model, "n_words long, cues array<string>", extract_features
    )
    examples = examples.select(
        F.xxhash64("text", "toxic").alias("example"), "toxic", "n_words", "cues"
    )
    return ToxicityModel(
        base_model.ngrams, *_fit_scorer(checkpoint_as_table(examples), max_cues)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for how likely the whole ``text`` is to be toxic, and the ``cues`` found in it.

    A null or empty text scores like any short text without cues. Rows are scored independently, with no shuffle unless
    the language model is too large to broadcast. Existing ``score`` and ``cues`` columns are overwritten.
    """
    return _with_deobfuscated_fields(
        docs, model, SCORE_SCHEMA, replace(model, ngrams={}).score_words
    )


def _with_deobfuscated_fields(
    docs: DataFrame,
    model: ToxicityModel,
    schema: str,
    extract: Callable[[list[str]], tuple],
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``extract`` to the deobfuscated words of each text."""
    if not isinstance(model.ngrams, NgramTable):
        return docs.withColumns(
            extract_text_fields(
                "text",
                schema,
                lambda texts: map(extract, map(model.decoder.restore, texts)),
            )
        )
    decoded_col = f"plain_{uuid.uuid4().hex}"
    fields = extract_text_fields(
        decoded_col, schema, lambda texts: map(extract, map(str.split, texts))
    )
    return model.ngrams.restore(docs, decoded_col).withColumns(fields).drop(decoded_col)


def _fit_scorer(
    examples: Checkpoint, max_cues: int
) -> tuple[dict[str, Cue], float, float]:
    """Fit the scorer. All cues are counted in Spark; only the candidates' occurrences are collected to the driver."""
    rows = examples.frame.drop("cues").toArrow().sort_by("example")
    toxic = rows["toxic"].to_numpy()
    base_rate = float(toxic.sum() + 0.01) / (len(rows) + 1)

    occurrences = examples.frame.selectExpr("example", "toxic", "explode(cues) AS cue")
    counts = occurrences.groupBy("cue").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")
    )
    log_likelihood_ratio = F.expr(f"n_toxic * ln(n_toxic / n / {base_rate}D)")
    log_likelihood_ratio += F.expr(
        f"if(n = n_toxic, 0, (n - n_toxic) * ln((1 - n_toxic / n) / {1 - base_rate}D))"
    )
    toxic_cues = counts.filter(f"n_toxic >= 2 AND n_toxic > n * {base_rate}D")
    candidates = checkpoint(
        toxic_cues.orderBy(log_likelihood_ratio.desc(), "cue").limit(max_cues)
    )
    cues = candidates.frame.toArrow().sort_by("cue")
    pairs = (
        occurrences.join(candidates.for_join(), "cue", "left_semi")
        .select("example", "cue")
        .toArrow()
    )
    pairs = pairs.sort_by([("example", "ascending"), ("cue", "ascending")])

    n_toxic = cues["n_toxic"].to_numpy()
    n_clean = pc.subtract(cues["n"], cues["n_toxic"]).to_numpy()
    weights = _fit_logistic(
        row=pc.index_in(pairs["example"], rows["example"]).to_numpy().astype(np.intp),
        cue=pc.index_in(pairs["cue"], cues["cue"]).to_numpy().astype(np.intp),
        length=_length_feature(rows["n_words"].to_numpy()),
        toxic=toxic,
        freedom=np.log((n_toxic / base_rate + 2) / (n_clean / (1 - base_rate) + 2)) ** 2
        + 1e-6,
        intercept=np.log(base_rate / (1 - base_rate)),
    ).tolist()
    floors = (n_toxic / (n_toxic + DOUBTS * (n_clean + 1))).tolist()
    fitted_cues = zip(cues["cue"].to_pylist(), map(Cue, weights, floors))
    return {name: cue for name, cue in fitted_cues if cue.weight > 0.01}, *weights[-2:]


def _fit_logistic(
    row: np.ndarray,
    cue: np.ndarray,
    length: np.ndarray,
    toxic: np.ndarray,
    freedom: np.ndarray,
    intercept: float,
) -> np.ndarray:
    """Fit by projected gradient descent and return the cue weights, followed by the intercept and the length weight.

    ``row`` and ``cue`` are the sparse feature matrix indices. A higher ``freedom`` weakens a cue's regularisation:
    this is the log-odds ratio scaling of Wang and Manning, "Baselines and Bigrams" (ACL 2012).
    """
    weights = np.concatenate([np.zeros(len(freedom)), [intercept, 0]])
    cue_weights = weights[:-2]
    mean_square = np.zeros(len(weights))
    for step_size in np.linspace(FIRST_STEP, 0, STEPS):
        errors = (
            _sigmoid(
                np.bincount(row, cue_weights[cue], len(toxic))
                + weights[-2]
                + weights[-1] * length
            )
            - toxic
        )
        errors *= np.where(toxic, FALSE_NEGATIVE_COST, 1)
        cue_grad = (
            np.bincount(cue, errors[row], len(freedom))
            + L1_PENALTY / freedom
            + L2_PENALTY * cue_weights / freedom**2
        )
        gradient = np.concatenate(
            [
                np.where(cue_weights > 0, cue_grad, np.minimum(cue_grad, 0)),
                [errors.sum(), errors @ length],
            ]
        )
        mean_square = 0.9 * mean_square + 0.1 * gradient**2
        weights -= step_size * gradient / np.sqrt(mean_square + 1e-9)
        np.maximum(cue_weights, 0, out=cue_weights)
    return weights
