"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed letter n-grams. An SVM
trained on just two closely related languages can focus on the features that distinguish them, and
the second stage only evaluates the SVMs of a text's predicted family.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventquay.llm.support.arrays import SLICE_BYTES, lengths_to_bounds
from eventquay.llm.support.columns import temp_column_name
from eventquay.llm.support.fitting import (
    LabelledSample,
    SparseRows,
    dot,
    collect_stratified_sample,
    minimize,
)
from eventquay.llm.support.tasks import annotate_documents

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted languages are grouped into an "other" family.
FAMILIES = {
    "austronesian": "id jv ms su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

FEATURE_BITS = 14
# This many classifiers take 128 MB, which every executor must hold in memory.
MAX_CLASSIFIERS = 2048

_L2_PENALTY = 1e-3
_MAX_FIT_ITERATIONS = 40
_NON_LETTER_BYTES = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class Tournament:
    """One-vs-one classifier with a linear SVM for each pair of classes in `names`.

    `machines` holds the weights in `combinations` order. A positive margin favours the first class.
    """

    names: np.ndarray
    machines: list[np.ndarray]

    @classmethod
    def fit(cls, features: SparseRows, labels: np.ndarray) -> "Tournament":
        classes, svms = np.unique(labels), []
        for positive, negative in combinations(classes, 2):
            indices = np.flatnonzero((labels == positive) | (labels == negative))
            svms.append(
                _fit_linear_svm(features.take(indices), labels[indices] == positive)
            )
        return cls(classes, svms)

    def play(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class with the most votes and that class's lowest pairwise probability.

        Ties are broken by that probability, then by the order of `names`.
        """
        probs = np.ones((len(features.bounds) - 1, len(self.names), len(self.names)))
        for (first, second), weights in zip(
            combinations(range(len(self.names)), 2), self.machines
        ):
            # Under the squared hinge loss a margin estimates 2p - 1 (Zhang, 2004).
            probs[:, first, second] = np.clip((1 + features.times(weights)) / 2, 0, 1)
            probs[:, second, first] = 1 - probs[:, first, second]
        min_probs = probs.min(axis=2)
        predictions = (2 * (probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return (
            self.names[predictions],
            min_probs[np.arange(len(predictions)), predictions],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (`families`) and a language classifier for each family (`within`)."""

    families: Tournament
    within: dict[str, Tournament]

    @classmethod
    def fit(
        cls, sample: LabelledSample, family_of: Mapping[str, str] = FAMILY_OF
    ) -> "LanguageModel":
        class_families = np.array(
            [family_of.get(code, "other") for code in sample.labels], dtype=object
        )
        family_sizes = np.unique(class_families, return_counts=True)[1]
        if (
            sum(comb(size, 2) for size in [len(family_sizes), *family_sizes])
            > MAX_CLASSIFIERS
        ):
            raise ValueError(
                f"over {MAX_CLASSIFIERS} machines are needed: name more even families"
            )
        features = extract_ngram_features(sample.texts)
        nonempty_rows = np.flatnonzero(np.diff(features.bounds))
        features = features.take(nonempty_rows)
        classes = sample.classes[nonempty_rows]
        languages = np.array(sample.labels, dtype=object)[classes]
        families = class_families[classes]
        classifiers = {}
        for family in np.unique(families):
            indices = np.flatnonzero(families == family)
            classifiers[family] = Tournament.fit(
                features.take(indices), languages[indices]
            )
        return cls(Tournament.fit(features, families), classifiers)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the product of both stages' probabilities."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if self.within:
            features = extract_ngram_features(texts)
            families, family_probs = self.families.play(features)
            for family, classifier in self.within.items():
                indices = np.flatnonzero(
                    (families == family) & (np.diff(features.bounds) > 0)
                )
                languages[indices], language_probs = classifier.play(
                    features.take(indices)
                )
                scores[indices] = family_probs[indices] * language_probs
        return languages, scores


def fit_language_model(
    docs: DataFrame,
    family_of: Mapping[str, str] = FAMILY_OF,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
) -> LanguageModel:
    """Fit a model on the documents that have a non-null `lang` and at least one letter in `text`.

    Training data is capped at `max_rows` texts and `max_bytes`; see `collect_stratified_sample`.
    """
    labels = docs.selectExpr("doc_id", "lang AS label")
    return LanguageModel.fit(
        collect_stratified_sample(docs, labels, max_rows, max_bytes), family_of
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language and a score from 0 to 1 to `docs` as `output_cols`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    trained languages. Texts may have any length. Predictions depend only on the `text` column.
    Empty input produces empty output.
    """
    schema = "{} string, {} double".format(*output_cols)
    return annotate_documents(
        docs, lambda texts: dict(zip(output_cols, model.predict(texts))), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with a score of at least `min_score`.

    By default, any trained language is allowed. A text unlike any of the training data gets a
    probability near 0.5 at both stages, so it scores about 0.25.
    """
    lang_col = temp_column_name()
    score_col = temp_column_name()
    is_allowed = (
        F.col(lang_col) != UNDETERMINED
        if languages is None
        else F.col(lang_col).isin(languages)
    )
    predictions = identify_languages(docs, model, (lang_col, score_col))
    return predictions.filter(is_allowed & (F.col(score_col) >= min_score)).drop(
        lang_col, score_col
    )


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each hashed n-gram's relative frequency in each text.

    Texts without letters produce empty rows.
    """
    indices = [np.zeros(0, np.int32)]
    values = [np.zeros(0, np.float32)]
    for text in texts.to_pylist():
        counts = _count_ngrams(text if any(map(str.isalpha, text)) else "")
        nonzero_indices = np.flatnonzero(counts > 0)
        nonzero_counts = counts[nonzero_indices]
        indices.append(nonzero_indices.astype(np.int32))
        values.append(np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32))
    bounds = lengths_to_bounds([len(row) for row in indices[1:]])
    return SparseRows(
        np.concatenate(indices), np.concatenate(values), bounds, 1 << FEATURE_BITS
    )


def _count_ngrams(text: str) -> np.ndarray:
    """Count the hashed byte bigrams and trigrams in a text's lowercased words."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    for offset in range(0, len(data), SLICE_BYTES):
        chunk = data[offset : offset + SLICE_BYTES + 2].astype(np.uint32)
        bigrams = chunk[1:-1] << 8 | chunk[2:]
        ngrams = np.concatenate([bigrams, chunk[:-2] << 16 | bigrams])
        np.add.at(counts, ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS), 1)
    return counts


def _fit_linear_svm(features: SparseRows, is_positive: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced class weights."""
    signs = np.where(is_positive, 1.0, -1.0)
    row_weights = 0.5 / np.where(is_positive, is_positive.sum(), (~is_positive).sum())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - signs * features.times(weights), 0)
        loss = row_weights @ slack**2 + _L2_PENALTY / 2 * dot(weights, weights)
        return (
            loss,
            features.weighted_sum(-2 * row_weights * signs * slack)
            + _L2_PENALTY * weights,
        )

    return minimize(objective, np.zeros(features.width), _MAX_FIT_ITERATIONS).astype(
        np.float32
    )
