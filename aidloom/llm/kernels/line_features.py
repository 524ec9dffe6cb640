"""Line-level surface features based on character, word and repetition statistics."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from aidloom.llm.kernels.batches import ByteSequences, WordSequences, mix64
from aidloom.llm.stop_words import STOP_WORDS

_SENTENCE_ENDS, _PUNCTUATION = ".!?", ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(
        sorted(set(string.punctuation) - set(_SENTENCE_ENDS + _PUNCTUATION))
    ),
    "blanks": string.whitespace,
}
_PHRASE_WORDS = 4
_SHORT_TEXT_WORDS = (10, 30, 100)

RATIO_FEATURES = (
    *_CHARACTER_CLASSES,
    "stop_words",
    "doubled_words",
    "repeated_phrases",
)
FEATURES = (
    "bias",
    *RATIO_FEATURES,
    *(f"root_of_{name}" for name in RATIO_FEATURES),
    "shortness",
    "log_word_length",
    "starts_in_lower_case",
    "ends_sentence",
    "is_repeated",
    "is_first",
    "is_last",
    *(f"text_short_of_{n_words}" for n_words in _SHORT_TEXT_WORDS),
)


class Lines:
    """Trimmed, non-blank lines of a batch, with their source ``row``, line ``number`` and ``length`` in characters."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        trimmed = pc.ascii_trim_whitespace(lines.flatten())
        lengths = pc.utf8_length(trimmed).to_numpy()
        non_blank = np.flatnonzero(lengths)
        offsets = lines.offsets.to_numpy()
        self.n_rows = len(texts)
        self.texts = trimmed.take(non_blank)
        self.length = lengths[non_blank].astype(np.int64)
        self.row = np.searchsorted(offsets, non_blank, "right") - 1
        self.number = non_blank - offsets[self.row]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``FEATURES`` order."""
        if not len(self.row):
            return np.zeros((0, len(FEATURES)))
        values = {**self._of_characters(), **self._of_words()}
        values |= {f"root_of_{name}": np.sqrt(values[name]) for name in RATIO_FEATURES}
        values["bias"] = np.ones(len(self.row))
        line_codes = self.texts.dictionary_encode().indices.to_numpy()
        values["is_repeated"] = _is_duplicated(self.row * len(self.row) + line_codes)
        values["is_first"] = np.diff(self.row, prepend=-1) > 0
        values["is_last"] = np.diff(self.row, append=self.n_rows) > 0
        return np.column_stack([values[name] for name in FEATURES])

    def _of_characters(self) -> dict[str, np.ndarray]:
        raw = ByteSequences(self.texts)
        starts = raw.offsets[:-1]
        n_bytes = np.diff(raw.offsets)
        data = raw.symbols.tobytes()
        values = {}
        for name, characters in _CHARACTER_CLASSES.items():
            mask = np.frombuffer(
                data.translate(bytes(chr(byte) in characters for byte in range(256))),
                np.uint8,
            )
            values[name] = np.add.reduceat(mask, starts, dtype=np.int32) / n_bytes
        values["starts_in_lower_case"] = np.isin(
            raw.symbols[starts], list(string.ascii_lowercase.encode())
        )
        values["ends_sentence"] = np.isin(
            raw.symbols[raw.offsets[1:] - 1], list(_SENTENCE_ENDS.encode())
        )
        return values

    def _of_words(self) -> dict[str, np.ndarray]:
        words = WordSequences(self.texts)
        n_words = np.diff(words.offsets)
        row = np.repeat(self.row, n_words)
        # Scope word IDs to each document so that repetition features do not depend on the rest of the batch.
        word_ids = (row * len(words.vocabulary) + words.symbols).astype(np.uint64)
        ngram_hashes = np.zeros_like(word_ids)
        for lag in range(_PHRASE_WORDS):
            ngram_hashes = mix64(ngram_hashes + np.roll(word_ids, lag))
        is_full_ngram = (
            np.arange(len(row)) - np.searchsorted(row, np.arange(self.n_rows))[row]
            >= _PHRASE_WORDS - 1
        )
        normalized = pc.utf8_lower(
            pc.ascii_trim(words.vocabulary.view(pa.string()), _PUNCTUATION)
        )
        masks = {
            "stop_words": pc.is_in(normalized, pa.array(STOP_WORDS)).to_numpy(
                zero_copy_only=False
            )[words.symbols],
            "doubled_words": np.append(False, word_ids[1:] == word_ids[:-1]),
            "repeated_phrases": np.zeros(len(row), bool),
        }
        masks["repeated_phrases"][is_full_ngram] = _is_duplicated(
            ngram_hashes[is_full_ngram]
        )
        values = {
            name: np.add.reduceat(mask, words.offsets[:-1], dtype=int) / n_words
            for name, mask in masks.items()
        }
        n_doc_words = np.bincount(row)[self.row]
        values |= {
            f"text_short_of_{size}": np.maximum(1 - n_doc_words / size, 0)
            for size in _SHORT_TEXT_WORDS
        }
        return values | {
            "shortness": n_words**-0.5,
            "log_word_length": np.log((self.length + 1) / n_words),
        }


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    return pd.Index(values).duplicated(keep=False)
