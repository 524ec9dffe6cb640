"""Sentence-level logistic regression trained on document-level labels with noisy-OR aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from aidloom.llm.kernels.batches import (
    ByteSequences,
    WordSequences,
    to_binary_array,
    find_run_starts,
    mix64,
)

_STEM_BYTES = range(3, 11)
_TYPOGRAPHIC_MARKS = "¡¿«»‹›„“”‘’…–—"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Minimum log-likelihood ratio to select a feature whose documents are toxic more often than the base rate.
_MIN_EVIDENCE = 4.0
_STEPS, _STEP_SIZE = 400, 0.3
_NON_TOXIC_LOGIT = -30.0


class Sentences:
    """Texts split into sentences at line breaks and after word-final periods, question marks and exclamation marks."""

    def __init__(self, texts: pa.Array):
        raw = ByteSequences(texts)
        data = raw.symbols
        whitespace_idx = np.flatnonzero(raw.symbols <= 32)
        sentence_ends = whitespace_idx[
            (data[whitespace_idx] == 10)
            | np.isin(data[whitespace_idx - 1], list(b".!?"))
        ]
        offsets = np.union1d(sentence_ends, raw.offsets)
        self.n_rows = len(texts)
        self.row = np.searchsorted(raw.offsets, offsets[:-1], "right") - 1
        self.texts = to_binary_array(data, offsets).view(pa.string())
        self.words = WordSequences(
            to_binary_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
        )
        self.of_word = np.repeat(
            np.arange(len(self.row), dtype=np.int32), np.diff(self.words.offsets)
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the vocabulary indices and feature hashes for each feature type.

        The types are the lowercased word and its prefixes of each stem length, which generalize to unseen inflections.
        """
        words = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary.view(pa.string()), _TYPOGRAPHIC_MARKS)
        )
        vocab_ids = np.arange(len(words))
        word_bytes = ByteSequences(words)
        yield vocab_ids, pd.util.hash_array(
            words.view(pa.binary()).to_numpy(zero_copy_only=False), categorize=False
        )
        lengths = np.diff(word_bytes.offsets)
        hashes = np.ones(len(words), np.uint64)
        for length in range(1, _STEM_BYTES.stop):
            long_enough = lengths[vocab_ids] >= length
            vocab_ids = vocab_ids[long_enough]
            hashes = mix64(
                hashes[long_enough]
                + word_bytes.symbols[word_bytes.offsets[vocab_ids] + length - 1]
            )
            if length in _STEM_BYTES:
                yield vocab_ids, hashes


@dataclass(frozen=True)
class SentenceModel:
    """Logistic model in which a sentence's logit is the bias plus the weights of its word features.

    ``weights`` are ordered by ascending feature hash. They are non-negative, so adding text cannot mask toxicity.
    """

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities that each sentence is toxic and that each document contains a toxic sentence."""
        known_hashes = pa.array(self.features)
        weights = np.append(self.weights, 0.0)
        word_weights = np.zeros(len(sentences.words.vocabulary))
        for vocab_ids, hashes in sentences.features():
            word_weights[vocab_ids] += weights[
                pc.index_in(hashes, known_hashes).fill_null(-1).to_numpy()
            ]
        logits = self.bias + np.bincount(
            sentences.of_word, word_weights[sentences.words.symbols], len(sentences.row)
        )
        return _noisy_or(logits, sentences.row, sentences.n_rows, 1)


def fit(
    texts: pa.Array, toxic: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> SentenceModel:
    """Fit the model by maximizing the sample-weighted log-likelihood with L1 regularization strength ``penalty``."""
    sentences = Sentences(texts)
    if not len(sentences.of_word) or not toxic.any():
        return SentenceModel(_NON_TOXIC_LOGIT, np.zeros(0, np.uint64), np.zeros(0))
    features = select_features(sentences, toxic)
    compute_gradient = make_likelihood_gradient(
        sentences, features, toxic, sample_weight, penalty
    )

    # Adam with linear learning rate decay, clipping parameters to their lower bounds.
    parameters = np.append(-np.log(len(sentences.row)), np.ones(len(features)))
    lower_bounds = np.append(_NON_TOXIC_LOGIT, np.zeros(len(features)))
    first_moment = second_moment = 0.0
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters + _STEP_SIZE * (1 - step / _STEPS) * update, lower_bounds
        )
    weights = parameters[1:]
    return SentenceModel(
        float(parameters[0]), features[weights > 0], weights[weights > 0]
    )


def make_likelihood_gradient(
    sentences: Sentences,
    features: np.ndarray,
    toxic: np.ndarray,
    sample_weight: np.ndarray,
    penalty: float,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return the gradient function of the ``fit`` objective. Its input is the bias followed by the feature weights."""
    sentence_ids, feature_ids = _find_feature_occurrences(sentences, features)
    # Sentences with no selected features have equal scores, so collapse them into one weighted instance per document.
    active, instance_ids = np.unique(sentence_ids, return_inverse=True)
    row = np.concatenate((sentences.row[active], np.arange(len(toxic))))
    count = np.concatenate(
        (
            np.ones(len(active)),
            np.bincount(np.delete(sentences.row, active), minlength=len(toxic)),
        )
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits = parameters[0] + np.bincount(
            instance_ids, parameters[1:][feature_ids], len(row)
        )
        sentence_probs, doc_probs = _noisy_or(logits, row, len(toxic), count)
        logit_grad = (
            count
            * sentence_probs
            * (sample_weight * (toxic / np.maximum(doc_probs, 1e-300) - 1))[row]
        )
        return np.append(
            logit_grad.sum(),
            np.bincount(feature_ids, logit_grad[instance_ids], len(features)) - penalty,
        )

    return compute_gradient


def select_features(sentences: Sentences, toxic: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of features whose documents are toxic significantly more often than the base rate."""
    n_rows = len(toxic)
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    vocab_row_keys = (
        sentences.words.symbols * np.int64(n_rows) + sentences.row[sentences.of_word]
    )
    word_ids, row = np.divmod(_distinct(vocab_row_keys), n_rows)
    selected = []
    for vocab_ids, hashes in sentences.features():
        vocab_to_feature = np.full(len(sentences.words.vocabulary), -1)
        features, vocab_to_feature[vocab_ids] = np.unique(hashes, return_inverse=True)
        feature_row_keys = vocab_to_feature[word_ids] * n_rows + row
        feature_ids, doc_ids = np.divmod(
            _distinct(feature_row_keys[feature_row_keys >= 0]), n_rows
        )
        n_docs = np.bincount(feature_ids, minlength=len(features))
        rate = np.clip(
            np.bincount(feature_ids, toxic[doc_ids], len(features))
            / np.maximum(n_docs, 1),
            1e-9,
            1 - 1e-9,
        )
        log_likelihood_ratio = n_docs * (
            rate * np.log(rate / prior) + (1 - rate) * np.log((1 - rate) / (1 - prior))
        )
        selected.append(
            features[(rate > prior) & (log_likelihood_ratio >= _MIN_EVIDENCE)]
        )
    return np.unique(np.concatenate(selected))


def _noisy_or(
    logits: np.ndarray, row: np.ndarray, n_rows: int, count: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    hazards = np.logaddexp(0.0, logits)
    return 0.0 - np.expm1(-hazards), 0.0 - np.expm1(
        -np.bincount(row, count * hazards, n_rows)
    )


def _find_feature_occurrences(
    sentences: Sentences, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sentence index and feature index for every occurrence of the given features."""
    occurrences = []
    for vocab_ids, hashes in sentences.features():
        vocab_to_feature = np.full(len(sentences.words.vocabulary), -1, np.int32)
        vocab_to_feature[vocab_ids] = (
            pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        )
        feature_ids = vocab_to_feature[sentences.words.symbols]
        occurrences.append(
            (sentences.of_word[feature_ids >= 0], feature_ids[feature_ids >= 0])
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[find_run_starts(values)]
