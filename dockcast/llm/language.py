"""Two-stage language identification: predict the language family, then the language within it.

Features are the square roots of a text's hashed byte trigram frequencies. One-vs-rest linear support
vector machines (SVMs) select the family. Within that family, one-vs-one SVMs vote on the language,
so each can focus on the features that separate two closely related languages.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockcast.llm.frames import (
    make_text_udf,
    sample_balanced,
    uniform_hash,
    with_text_columns,
)
from dockcast.llm.words import text_bytes

UNDETERMINED = "und"

# Groups of related languages by their ISO 639-1 codes.
_LANGUAGES_BY_FAMILY = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in _LANGUAGES_BY_FAMILY.items()
    for code in codes.split()
}

_FEATURE_BITS = 12
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized feature vector per text. Each text is padded with a space at both ends."""
    encoded = text_bytes(texts, lower=True)
    padded = np.concatenate(
        [np.full(1, 0x20, np.uint8), encoded.values, np.zeros(2, np.uint8)]
    )
    trigrams = np.ndarray(len(encoded.values), "<u4", padded, strides=1) & np.uint32(
        0xFFFFFF
    )
    buckets = (trigrams * _FIBONACCI_MULTIPLIER) >> np.uint32(32 - _FEATURE_BITS)
    counts = [
        np.bincount(row[:-1], minlength=1 << _FEATURE_BITS)
        for row in encoded._replace(values=buckets).rows()
    ]
    return np.sqrt(
        np.array(counts, np.float32)
        / np.maximum(encoded.lengths - 1, 1).astype(np.float32)[:, None]
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 10.0, max_epochs: int = 30
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights, with the intercept last.

    Labels are +1 or -1; rows labelled 0 are ignored. Uses dual coordinate descent (Hsieh et al., 2008)
    in a fixed pseudo-random order.
    """
    weights = np.zeros(features.shape[1] + 1)
    alphas = np.zeros(len(features))
    sample = np.ones_like(weights)
    diagonal_term = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(np.flatnonzero(labels)).tolist():
            sample[:-1] = features[row]
            gradient = (
                labels[row] * (weights @ sample) - 1 + diagonal_term * alphas[row]
            )
            if gradient < 0 or alphas[row] > 0:
                step = max(-gradient / (sample @ sample + diagonal_term), -alphas[row])
                alphas[row] += step
                weights += step * labels[row] * sample
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < 0.1:
            break
    return weights.astype(np.float32)


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", features, weights[:-1]).astype(np.float64) + weights[-1]


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Map margins to confidence scores: 0.5 on the decision boundary and about 0.95 at a margin of 1."""
    return 0.5 + 0.5 * np.tanh(1.5 * margins)


@dataclass(frozen=True)
class LanguageFamilyModel:
    """Classifiers for one family of languages.

    `machine` is the family's one-vs-rest SVM. `duels` holds a one-vs-one SVM for each pair of
    languages, with the first of the pair as the positive class.
    """

    languages: list[str]
    machine: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted language and its minimum pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(features), len(self.languages)))
        min_confidence = np.ones_like(votes)
        for pair, weights in self.duels.items():
            margins = _compute_margins(features, weights)
            for language, signed_margins in zip(pair, (margins, -margins)):
                votes[:, language] += signed_margins > 0
                min_confidence[:, language] = np.minimum(
                    min_confidence[:, language], _margins_to_confidence(signed_margins)
                )
        predictions = (2 * votes + min_confidence).argmax(axis=1)
        return (
            np.array(self.languages, object)[predictions],
            min_confidence[np.arange(len(features)), predictions],
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
    max_rows: int = 4000,
) -> list[LanguageFamilyModel]:
    """Train on the full `text` and the `lang` of at most `max_rows` documents, roughly balanced across languages.

    The sample is selected by hash and takes 16 KB per row. Rows with a null language or no letters are
    skipped. A language missing from `families` is treated as its own family.
    """

    def serialize_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [vector.tobytes() for vector in _extract_features(texts)], pa.binary()
        )

    labelled_docs = docs.select(
        "lang", "text", uniform_hash("doc_id", "text").alias("draw")
    )
    sample = (
        sample_balanced(labelled_docs, "lang", labelled_docs["draw"], max_rows)
        .where(labelled_docs["text"].rlike(r"\p{L}"))
        .select(
            "draw",
            "lang",
            make_text_udf(serialize_features, "binary")("text").alias("point"),
        )
        .orderBy("draw", "lang")
        .take(max_rows)
    )
    languages = np.array([row["lang"] for row in sample], object)
    features = np.array([np.frombuffer(row["point"], np.float32) for row in sample])
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        languages_by_family.setdefault(families.get(language, language), []).append(
            language
        )

    def fit_family(members: list[str]) -> LanguageFamilyModel:
        is_member = np.array([languages == member for member in members], float)
        pairs = combinations(range(len(members)), 2)
        pairwise_svms = {
            (first, second): fit_svm(features, is_member[first] - is_member[second])
            for first, second in pairs
        }
        return LanguageFamilyModel(
            members, fit_svm(features, 2 * is_member.sum(axis=0) - 1), pairwise_svms
        )

    return [fit_family(members) for members in languages_by_family.values()]


def identify_languages(docs: DataFrame, model: list[LanguageFamilyModel]) -> DataFrame:
    """Add or replace `lang_pred` and its confidence `score` (0 to 1), using only each row's full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    is empty.
    """

    def predict(texts: pa.Array) -> list:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model:
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            features = _extract_features(texts)
            margins = np.array(
                [_compute_margins(features, family.machine) for family in model]
            )
            for family_index, family in enumerate(model):
                in_family = has_letter & (margins.argmax(axis=0) == family_index)
                languages[in_family], language_confidence = family.vote(
                    features[in_family]
                )
                scores[in_family] = (
                    _margins_to_confidence(margins[family_index, in_family])
                    * language_confidence
                )
        return [pa.array(languages, pa.string()), scores]

    return with_text_columns(docs, predict, "lang_pred string, score double")
