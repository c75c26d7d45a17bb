"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs, with one classifier per pair of families and one per pair of languages in
a family. A within-family classifier is trained only on its two languages, so its weights focus on the features
that distinguish them. The features are hashed character 1- to 4-grams of the full text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.constants import constant_table
from reelmart.llm.svm import OneVsOneClassifier, fit_svm
from reelmart.llm.words import casefold_code_points
from reelmart.llm.workers import (
    flatten_list_array,
    offsets_to_segment_ids,
    apply_text_udf,
)

UNDETERMINED_LANGUAGE = "und"

# Language families by ISO 639-1 code. An unlisted code forms its own family, including variants such as zh-Hant.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "dravidian": ("kn", "ml", "ta", "te"),
}

FEATURE_BITS = 13
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
# Knuth's 32-bit multiplicative hash constant.
HASH_FACTOR = 2654435761
# Lengths, in words, of the excerpts that augment each training document. Short texts are the hardest to classify.
EXCERPT_WORDS = (2, 5, 15)
# Classifiers are broadcast at 32 kB each, so label sets that need more than this are rejected.
MAX_CLASSIFIERS = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        return sorted(
            language for classifier in self.within for language in classifier.classes
        )

    def predict(self, texts: Sequence[str]) -> list[tuple[str, str | None, float]]:
        """Return ``(language, family, score)`` for each text."""
        results = [(UNDETERMINED_LANGUAGE, None, 0.0)] * len(texts)
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(pa.array(texts, pa.string()), r"\pL")
        )
        if not self.within or not len(valid_indices):
            return results
        features = _extract_features([texts[idx] for idx in valid_indices])
        families, family_scores = self.between.predict(features)
        for family in np.unique(families):
            mask = families == family
            classifier = self.within[family]
            languages, scores = classifier.predict(features[mask])
            for idx, language, score in zip(
                valid_indices[mask], languages, scores * family_scores[mask]
            ):
                results[idx] = (
                    classifier.classes[language],
                    self.between.classes[family],
                    float(score),
                )
        return results


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_language: int = 1000,
    cost: float = 5.0,
) -> LanguageModel:
    """Train on ``docs (text, lang)``, sampling up to ``texts_per_language`` distinct texts per language by hash.

    Each binary classifier is fitted in its own task, and the same sample limit applies to each family in a family
    classifier. Rows with no label or no letters are ignored, and duplicate rows count once. If no usable rows remain,
    the model has no languages. The result is independent of row order and partitioning.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("hash")
    )
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED_LANGUAGE) & F.col("text").rlike(r"\p{L}")
    )
    thresholds = _compute_hash_thresholds(labelled, texts_per_language)
    by_family = _group_by_family(list(thresholds), families)
    if (
        sum(math.comb(len(classes), 2) for classes in (by_family, *by_family.values()))
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"These labels need more than {MAX_CLASSIFIERS} machines; group them into families"
        )
    class_pairs = list(combinations(by_family.values(), 2))
    class_pairs += [
        ([first], [second])
        for family in by_family.values()
        for first, second in combinations(family, 2)
    ]
    pair_weights = iter(
        _fit_classifiers(
            _sample_examples(labelled, thresholds),
            class_pairs,
            texts_per_language,
            cost,
        )
    )

    def build_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        weights = [next(pair_weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, NUM_FEATURES)
        )

    return LanguageModel(
        build_classifier(list(by_family)),
        [build_classifier(family) for family in by_family.values()],
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add the struct ``output_col`` with ``lang``, ``family`` and a 0-1 ``score``, based only on the full ``text``.

    The score is the product of the two stages' confidences; near 0.5, one stage was ambiguous. A text that is null or
    has no letters gets ``und``, a null family and score 0, as does every text if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "struct<lang: string, family: string, score: double>"
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.predict(texts),
        schema,
        F.col("text"),
    )
    return docs.withColumn(output_col, prediction)


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    """Return the square roots of the relative n-gram frequencies, giving a unit vector for a text of any length."""
    code_points, offsets = casefold_code_points(texts, r"\pL\pM")
    mask = code_points != 0
    mask[1:] |= code_points[:-1] != 0
    mask[offsets[:-1]] = True
    code_points = code_points[mask]
    row_offsets = offsets_to_segment_ids(offsets)[mask].astype(np.int64) << FEATURE_BITS
    counts = np.zeros((len(texts) + 1) * NUM_FEATURES, np.int64)
    text_starts = np.flatnonzero(np.diff(row_offsets)) + 1
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * np.uint32(HASH_FACTOR)
        # N-grams that cross a text boundary are counted in an extra last row, which is discarded.
        if shift:
            row_offsets[np.maximum(text_starts - shift, 0)] = len(texts) << FEATURE_BITS
        counts += np.bincount(
            row_offsets[: len(hashes)] + (hashes >> 32 - FEATURE_BITS),
            minlength=len(counts),
        )
    counts = counts.reshape(-1, NUM_FEATURES)[:-1].astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _build_examples(texts: Sequence[str]) -> list[list[dict[str, np.ndarray]]]:
    """Return sparse feature vectors for each text and its excerpts."""
    examples = []
    for text in texts:
        words = text.split()
        starts = np.linspace(0, len(words), len(EXCERPT_WORDS) + 2, dtype=int)[1:-1]
        excerpts = [
            " ".join(words[start : start + count])
            for start, count in zip(starts, EXCERPT_WORDS, strict=True)
        ]
        features = _extract_features(
            [text, *(excerpt for excerpt in excerpts if any(map(str.isalpha, excerpt)))]
        )
        examples.append(
            [
                {
                    "indices": np.flatnonzero(row).astype(np.int16),
                    "values": row[row > 0],
                }
                for row in features
            ]
        )
    return examples


def _compute_hash_thresholds(labelled: DataFrame, sample_size: int) -> dict[str, int]:
    """Return per-language hash thresholds that limit the shuffle to ``sample_size`` distinct texts plus a margin."""
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .take(MAX_CLASSIFIERS + 2)
    )
    target_size = sample_size * 4 // 3 + 50
    return {
        lang: (2**64 - 1) * target_size // max(count, target_size) - 2**63
        for lang, count in counts
    }


def _sample_examples(labelled: DataFrame, thresholds: Mapping[str, int]) -> DataFrame:
    """Return ``(lang, hash, examples, rank)`` for each distinct text within its language's hash threshold."""
    spark = labelled.sparkSession
    records = [
        {"lang": lang, "last_hash": threshold} for lang, threshold in thresholds.items()
    ]
    texts = labelled.join(
        constant_table(spark, records, "lang: string, last_hash: long"), "lang"
    )
    schema = "array<struct<indices: array<smallint>, values: array<float>>>"
    sample = texts.filter("hash <= last_hash").distinct()
    sample = sample.select(
        "lang",
        "hash",
        apply_text_udf(spark, _build_examples, schema, F.col("text")).alias("examples"),
    )
    return sample.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    )


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    by_family: dict[str, list[str]] = {}
    for language in sorted(languages):
        code = (
            language
            if language in language_to_family
            else re.split("[-_]", language)[0]
        )
        by_family.setdefault(language_to_family.get(code, code), []).append(language)
    return by_family


def _fit_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    texts_per_class: int,
    cost: float,
) -> list[np.ndarray]:
    """Fit one SVM per pair of language lists and return the weights. The first list is the positive class."""
    assignments = [
        {
            "lang": lang,
            "machine": classifier_id,
            "sign": sign,
            "texts": max(1, texts_per_class // len(languages)),
        }
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair, strict=True)
        for lang in languages
    ]
    schema = "lang: string, machine: int, sign: int, texts: int"
    training_data = sample.join(
        constant_table(sample.sparkSession, assignments, schema), "lang"
    )

    def fit(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by([("lang", "ascending"), ("rank", "ascending")])
        examples = pc.list_flatten(texts["examples"]).combine_chunks()
        labels = np.repeat(
            texts["sign"].to_numpy(), pc.list_value_length(texts["examples"]).to_numpy()
        )
        (indices, offsets), (values, _) = flatten_list_array(
            examples.field("indices")
        ), flatten_list_array(examples.field("values"))
        sparse_rows = [
            (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
        weights = fit_svm(sparse_rows, labels, NUM_FEATURES, cost).astype(np.float32)
        return pa.table(
            {"machine": texts["machine"][:1], "weights": [weights.tobytes()]}
        )

    fitted = (
        training_data.filter("rank <= texts")
        .groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(fitted.collect())
    ]
