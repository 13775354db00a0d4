"""License notice detection with a trained paragraph classifier.

A multinomial logistic regression over sparse word 1- to 3-grams classifies each paragraph as a
known license family, an unknown license, or no license. Probabilities are calibrated on held-out
paragraphs. A family is reported only if its probability reaches a threshold derived from unseen
licenses and the paragraph matches one of that family's templates; any other notice is `unknown`.

A line break ends a paragraph unless it only wraps a sentence, and each paragraph is assigned at
most one family. Words are runs of letters and digits, compared case-insensitively for A-Z. Null or
empty text has no notices. See `documents` for the other edge cases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    left,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from playtally.llm.arrays import to_binary_array, find_equal_runs, flat
from playtally.llm.documents import chunked_udf, valid_utf8_text
from playtally.llm.license_texts import (
    FAMILIES,
    NO_LICENSE,
    OTHER_LICENSES,
    OOV_TOKEN,
    UNKNOWN_LICENSE,
    generate_synthetic_examples,
)
from playtally.llm.samples import bounded_sample

TRAINING_ROWS = 2_000
TRAINING_CHARACTERS = 2_000
EXAMPLES_PER_CLASS = 300
MAX_NGRAM_SIZE = 3
# Fraction of unseen licenses allowed to reach the threshold for reporting a family.
FAMILY_FALSE_POSITIVE_RATE = 0.05
# Fraction of a template's bigrams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.8
# Maximum lengths in bytes of a wrapped line and of a blank line (at most a comment marker).
WIDEST_WRAP, BLANK_LINE = 120, 4

NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "family": pa.string(),
            "predicted": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
        }
    )
)

Example = tuple[str, str]

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase A-Z, turn separators into spaces and respell "licence", preserving byte length."""
    return text.translate(_NORMALIZATION_TABLE).replace(b"licence", b"license")


def _words(text: str) -> list[bytes]:
    return _normalize_text(text.encode()).split()


def paragraph_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the paragraph boundaries of the texts delimited by `bounds`, as byte offsets."""
    ends = np.union1d(np.flatnonzero(data == ord("\n")) + 1, bounds)
    sizes, ends = np.diff(ends), ends[1:]
    last_bytes = data.take(
        ends - 2 - (data.take(ends - 2, mode="clip") == ord("\r")), mode="clip"
    )
    is_boundary = (
        np.isin(last_bytes, list(b".!?"))
        | (sizes > WIDEST_WRAP)
        | (sizes <= BLANK_LINE)
    )
    return np.union1d(ends[is_boundary], bounds)


class LicenseTemplates:
    """License templates grouped by family and stored as sets of word bigrams."""

    def __init__(self, texts_by_family: Mapping[str, Sequence[str]]) -> None:
        self._sets = {
            family: [
                set(pairwise(words)) or set(words)
                for words in map(_words, texts)
                if words
            ]
            for family, texts in texts_by_family.items()
        }

    def similarity(self, paragraph: str, family: str | None = None) -> float:
        """Return the highest containment of a template in `paragraph`, within `family` if given."""
        words = _words(paragraph)
        ngrams = {*words, *pairwise(words)}
        families = [self._sets.get(family, [])] if family else self._sets.values()
        return max(
            (
                len(template & ngrams) / len(template)
                for templates in families
                for template in templates
            ),
            default=0.0,
        )


class NgramVectorizer:
    """Maps word n-grams to feature indices, with one shared ID for out-of-vocabulary words.

    Words come from `vocabulary`. An n-gram must occur at least twice in `paragraphs` to be indexed.
    """

    def __init__(self, vocabulary: Sequence[str], paragraphs: Sequence[str]) -> None:
        words = sorted({word for text in vocabulary for word in _words(text)})
        self._words = pa.array(words, pa.string())
        _, keys = self._ngrams(*flat(pa.array(paragraphs, pa.string())))
        keys, counts = np.unique(keys, return_counts=True)
        self._numbers = pd.Index(keys[counts > 1])

    def __len__(self) -> int:
        return len(self._numbers)

    def _ngrams(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        normalized = to_binary_array(
            np.frombuffer(_normalize_text(data.tobytes()), np.uint8), bounds
        )
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(normalized.view(pa.string()))
        )
        paragraph_ids = pc.list_parent_indices(tokens).to_numpy()
        token_ids = pc.index_in(tokens.flatten(), self._words).fill_null(
            -1
        ).to_numpy() + np.int64(2)
        ngrams = []
        keys = token_ids
        has_known_word = token_ids > 1
        for offset in range(MAX_NGRAM_SIZE):
            if offset:
                keys = keys[:-1] << 21 | token_ids[offset:]
                has_known_word = has_known_word[:-1] | has_known_word[1:]
            (positions,) = (
                has_known_word & (paragraph_ids[: len(keys)] == paragraph_ids[offset:])
            ).nonzero()
            ngrams.append((paragraph_ids[positions], keys[positions]))
        return tuple(map(np.concatenate, zip(*ngrams)))

    def present(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (paragraph index, feature index) pairs as two arrays."""
        paragraph_ids, keys = self._ngrams(data, bounds)
        feature_ids = self._numbers.get_indexer(keys)
        pairs = np.sort((paragraph_ids << 32 | feature_ids)[feature_ids >= 0])
        pairs = pairs[find_equal_runs(pairs)[0]]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier with a probability threshold for reporting a family."""

    classes: list[str]
    features: NgramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    templates: LicenseTemplates
    temperature: float = 1.0
    threshold: float = 0.5

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the temperature-scaled class logits for each paragraph."""
        paragraph_ids, feature_ids = self.features.present(data, bounds)
        sums = [
            np.bincount(paragraph_ids, row[feature_ids], len(bounds) - 1)
            for row in self.weights
        ]
        return (np.stack(sums, axis=1) + self.intercepts) / self.temperature

    def calibrated(self, held_out: Sequence[Example]) -> LicenseModel:
        """Return a copy of the model with its temperature and threshold fitted on `held_out`."""
        texts, class_names = zip(*held_out)
        labels = np.array([self.classes.index(name) for name in class_names])
        logits = self.scores(*flat(pa.array(texts))) * self.temperature

        def log_loss(temperature: float) -> float:
            true_class_probs = _softmax(logits / temperature)[
                np.arange(len(labels)), labels
            ]
            return -np.log(true_class_probs + 1e-12).sum()

        temperature = min(np.geomspace(0.25, 4, 41), key=log_loss)
        is_family = ~np.isin(self.classes, [NO_LICENSE, UNKNOWN_LICENSE])
        unseen_probs = _softmax(
            logits[labels == self.classes.index(UNKNOWN_LICENSE)] / temperature
        )
        threshold = np.quantile(
            unseen_probs[:, is_family].max(axis=1), 1 - FAMILY_FALSE_POSITIVE_RATE
        )
        return replace(self, temperature=float(temperature), threshold=float(threshold))

    def notices(self, texts: pa.Array) -> pa.ListArray:
        """Return the license notices in each text as a `NOTICES_TYPE` array."""
        data, text_bounds = flat(texts)
        bounds = paragraph_bounds(data, text_bounds)
        probs = _softmax(self.scores(data, bounds))
        no_license_id = self.classes.index(NO_LICENSE)
        (flagged,) = (probs[:, no_license_id] < 0.5).nonzero()
        probs[:, no_license_id] = 0
        results = [[] for _ in range(len(texts))]
        byte_offset = 0
        char_offset = 0
        for paragraph_id, text_id in zip(
            flagged, text_bounds.searchsorted(bounds[flagged], "right") - 1
        ):
            if not results[text_id]:
                byte_offset, char_offset = text_bounds[text_id], 0
            char_offset += len(
                data[byte_offset : bounds[paragraph_id]].tobytes().decode()
            )
            byte_offset = bounds[paragraph_id]
            paragraph = (
                data[byte_offset : bounds[paragraph_id + 1]].tobytes().decode().rstrip()
            )
            predicted = self.classes[probs[paragraph_id].argmax()]
            prob = probs[paragraph_id].max()
            similarity = self.templates.similarity(paragraph, predicted)
            is_confirmed = prob >= self.threshold and similarity >= MIN_SIMILARITY
            family = predicted if is_confirmed else UNKNOWN_LICENSE
            end = char_offset + len(paragraph)
            results[text_id].append(
                (char_offset, end, family, predicted, prob, similarity)
            )
        return pa.array(results, NOTICES_TYPE)


def _fit(
    spark: SparkSession,
    examples: Sequence[Example],
    vectorizer: NgramVectorizer,
    templates: LicenseTemplates,
) -> LicenseModel:
    texts, labels = zip(*examples)
    classes = sorted(set(labels))
    paragraph_ids, feature_ids = vectorizer.present(*flat(pa.array(texts)))
    by_paragraph = np.split(
        feature_ids, paragraph_ids.searchsorted(np.arange(1, len(texts)))
    )
    rows = [
        (
            SparseVector(len(vectorizer), indices, np.ones(len(indices))),
            classes.index(label),
        )
        for indices, label in zip(by_paragraph, labels)
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return LicenseModel(
        classes, vectorizer, np.ascontiguousarray(weights), intercepts, templates
    )


def _sample_examples(
    df: DataFrame, paragraph: Column, label: Column | str, max_rows: int
) -> list[Example]:
    sample_key = xxhash64("text").alias("draw")
    examples = df.select(left(paragraph, lit(TRAINING_CHARACTERS)), label, sample_key)
    return [
        row[:2] for row in bounded_sample(examples, col("draw"), max_rows).collect()
    ]


def train_license_model(
    documents: DataFrame,
    labelled: DataFrame | None = None,
    *,
    training_rows: int = TRAINING_ROWS,
) -> LicenseModel:
    """Train a classifier on statements from `license_texts` mixed with prose from `documents`.

    The prose is a sample of at most `training_rows` lines that neither match a template nor mention
    a license. `labelled` can supply up to `training_rows` more paragraphs, in columns `text` and
    `family`, which also become templates. Sampled text is truncated to `TRAINING_CHARACTERS`.
    """
    user_examples = []
    if labelled is not None:
        user_examples = _sample_examples(
            labelled.dropna(subset="family"), valid_utf8_text(), "family", training_rows
        )
    texts_by_family = {name: family.templates for name, family in FAMILIES.items()}
    for text, label in user_examples:
        if label not in (NO_LICENSE, UNKNOWN_LICENSE):
            texts_by_family.setdefault(label, []).append(text)
    templates = LicenseTemplates(texts_by_family)

    lines = F.split(valid_utf8_text(), "\n")
    sampled_line = lines[pmod(F.hash("text"), size(lines))]
    prose = [
        text
        for text, _ in _sample_examples(
            documents, sampled_line, lit(NO_LICENSE), training_rows
        )
        if "licen" not in text.lower() and templates.similarity(text) < MIN_SIMILARITY
    ]

    # Hold out some prose and licenses so that calibration uses data not seen in training.
    train_licenses = [name for i, name in enumerate(OTHER_LICENSES) if i % 3]
    split = len(prose) // 4
    train_examples = [
        *generate_synthetic_examples(
            prose[split:], train_licenses, EXAMPLES_PER_CLASS, seed=0
        ),
        *user_examples,
    ]
    held_out = generate_synthetic_examples(
        prose[:split], OTHER_LICENSES[::3], EXAMPLES_PER_CLASS // 3, 1
    )
    vocab_examples = [
        *generate_synthetic_examples([], train_licenses, EXAMPLES_PER_CLASS, seed=0),
        *user_examples,
    ]
    vocabulary = [text.replace(OOV_TOKEN, "") for text, _ in vocab_examples]
    vectorizer = NgramVectorizer(vocabulary, [text for text, _ in train_examples])
    return _fit(
        documents.sparkSession, train_examples, vectorizer, templates
    ).calibrated(list(held_out))


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Add `notices`, the paragraphs that declare a license, and their sorted distinct `families`.

    Each notice has `start` and `end` offsets in code points, a `family`, the `predicted` class with
    its `probability`, and the `similarity` to that class's closest template.
    """
    notices_udf = chunked_udf(
        NOTICES_TYPE, lambda: model.notices, 1 << 20
    ).asNondeterministic()
    scanned = documents.withColumn("notices", notices_udf(valid_utf8_text()))
    return scanned.withColumn("families", sort_array(array_distinct("notices.family")))
