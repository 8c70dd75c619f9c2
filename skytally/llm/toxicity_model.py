"""Toxicity classifier: feature extraction, scoring and training from document-level labels.

Each word is represented by its word embedding concatenated with its max-pooled character n-gram
embeddings, which generalize to spellings not seen in training. A text is split into overlapping
windows, and its score is the maximum window score.
"""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm import gru
from skytally.llm.batches import (
    Words,
    get_utf8_buffers,
    hash_strings,
    build_list_array,
    sizes_to_offsets,
    slice_by_size,
    get_value_lengths,
)

_BYTE_NGRAM_SIZES = (3, 4, 5)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_WINDOWS_PER_PASS = 1024
_TOP_K_WINDOWS = 6
# Z-score for the confidence required to initialize a feature as an indicator of toxicity.
_WILSON_Z = 3.0

Counts = dict[str, pd.Series]


@dataclass(frozen=True)
class ToxicityModelConfig:
    """Network dimensions and training hyperparameters."""

    window_words: int = 32
    stride_words: int = 24
    vocabulary: int = 2048
    embedding: int = 4
    hidden: int = 8
    steps: int = 150
    batch_texts: int = 32
    rate: float = 0.05
    seed: int = 0


def _extract_features(unique_words: pa.Array) -> dict[str, pa.ListArray]:
    """Return each word's feature keys: its hash and the byte n-grams of the space-padded word."""
    normalized = pc.utf8_trim(pc.utf8_lower(unique_words), _EDGE_PUNCTUATION)
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" ", normalized, " ", "")
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(data), "<i8", padded, strides=(1,))
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ngrams = np.stack(
        [byte_windows & (256**size - 1) for size in _BYTE_NGRAM_SIZES], axis=1
    )
    counts = sum(
        np.maximum(np.diff(offsets) - size + 1, 0) for size in _BYTE_NGRAM_SIZES
    )
    return {
        "word": build_list_array(
            np.arange(len(offsets)), hash_strings(normalized).view(np.int64)
        ),
        "characters": build_list_array(
            sizes_to_offsets(counts),
            ngrams[remaining_bytes[:, None] >= _BYTE_NGRAM_SIZES],
        ),
    }


def _count_document_frequencies(texts: pa.Array) -> Counts:
    """Count the texts containing each word and n-gram key. Sorted keys keep merge memory low."""
    totals = dict.fromkeys(
        ("word", "characters"), pd.Series([], np.zeros(0, np.int64), float)
    )
    for chunk in slice_by_size(get_value_lengths(texts), 1 << 19):
        words = Words.split(texts[chunk])
        codes_by_text = [
            pd.unique(words.codes[start:stop])
            for start, stop in pairwise(words.offsets)
        ]
        for name, keys in _extract_features(words.distinct).items():
            codes, unique_keys = pd.factorize(keys.flatten().to_numpy(), sort=True)
            encoded_keys = build_list_array(
                sizes_to_offsets(get_value_lengths(keys)), codes
            )
            counts = np.zeros(len(unique_keys))
            for word_codes in codes_by_text:
                counts[encoded_keys.take(word_codes).flatten().to_numpy()] += 1
            totals[name] = totals[name].add(
                pd.Series(counts, unique_keys), fill_value=0
            )
    return totals


def _split_words_in_slices(texts: pa.Array) -> Words:
    """Apply ``Words.split`` one slice at a time to limit working memory, and merge the results."""
    parts = [
        Words.split(texts[chunk]) for chunk in slice_by_size(get_value_lengths(texts))
    ]
    encoded = [
        pa.DictionaryArray.from_arrays(part.codes, part.distinct) for part in parts
    ]
    encoded = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()
    sizes = np.concatenate([np.diff(part.offsets) for part in parts])
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
    )


def _toxicity_evidence(
    n: pd.Series, n_toxic: pd.Series, base_rate: float
) -> np.ndarray:
    """Return how far the Wilson lower bound on each feature's toxic rate exceeds the base rate.

    The result is scaled to the range 0 to 1.
    """
    n_toxic, z = n_toxic.clip(0, n), _WILSON_Z
    lower_bound = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * (n - n_toxic) / n + z**2 / 4)
    ) / (n + z**2)
    return (
        ((lower_bound - base_rate) / (1 - base_rate)).clip(lower=0).to_numpy(np.float32)
    )


def _build_windows(
    codes: np.ndarray, offsets: np.ndarray, size: ToxicityModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return word codes shaped (step, window) and padded with -1, and per-text window offsets."""
    overflow_words = np.maximum(np.diff(offsets) - size.window_words, 0)
    counts = 1 + -(-overflow_words // size.stride_words)
    window_offsets = sizes_to_offsets(counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - window_offsets[text_indices])
        * size.stride_words
    )
    positions = starts + np.arange(size.window_words)[:, None]
    positions[positions >= offsets[text_indices + 1]] = -1
    return np.append(codes, np.int32(-1))[positions], window_offsets


def _embed_words(
    embeddings: gru.Weights, embedding_indices: dict[str, pa.ListArray]
) -> np.ndarray:
    """Return one input vector per word, followed by a zero vector for padding."""
    pooled_parts = []
    for name, indices in embedding_indices.items():
        pooled = np.zeros((len(indices) + 1, embeddings[name].shape[1]), np.float32)
        in_vocab = np.flatnonzero(get_value_lengths(indices))
        feature_vectors = embeddings[name].take(indices.flatten().to_numpy(), axis=0)
        pooled[in_vocab] = np.maximum.reduceat(
            feature_vectors, sizes_to_offsets(get_value_lengths(indices))[in_vocab]
        )
        pooled_parts.append(pooled)
    return np.hstack(pooled_parts)


def _add_weights(one: gru.Weights, other: gru.Weights) -> gru.Weights:
    return {name: one.get(name, 0) + values for name, values in other.items()}


class ToxicityModel:
    """A trained classifier. The size of ``parameters`` is bounded by ``ToxicityModelConfig``."""

    def __init__(
        self,
        size: ToxicityModelConfig,
        parameters: tuple[dict, gru.Weights, gru.Weights],
    ):
        self._size, self.parameters = size, parameters
        self._keys, self._embeddings, self._weights = parameters

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, size: ToxicityModelConfig
    ) -> "ToxicityModel":
        """Train on ``texts`` with 0/1 ``labels``. Scores are constant if a class is missing."""
        rng = np.random.default_rng(size.seed)
        base_rate = (labels.sum() + 0.1) / (max(len(labels), 1) + 0.2)
        weights = gru.init_weights(2 * size.embedding, size.hidden, rng)
        weights["bias"] += np.log(base_rate / (1 - base_rate))

        # One word among thousands can determine a text's label. To help gradient descent find it,
        # the vocabulary favours discriminative features over frequent ones, and each embedding is
        # initialized from its feature's evidence score.
        toxic_freqs = _count_document_frequencies(texts.filter(labels == 1))
        keys = {}
        embeddings = {}
        leave_one_out_deltas = ({}, {})
        for name, non_toxic_freqs in _count_document_frequencies(
            texts.filter(labels == 0)
        ).items():
            doc_freqs = non_toxic_freqs.add(toxic_freqs[name], fill_value=0).loc[
                lambda n: n > 1
            ]
            n_toxic = toxic_freqs[name].reindex(doc_freqs.index, fill_value=0)
            stats = pd.DataFrame({"texts": doc_freqs, "toxic": n_toxic})
            stats["evidence"] = _toxicity_evidence(stats.texts, stats.toxic, base_rate)
            vocab = stats.nlargest(size.vocabulary, ["evidence", "texts"])
            evidence = vocab[["evidence"]].to_numpy()
            noise = 0.02 * rng.random((len(vocab), size.embedding), np.float32)
            keys[name], embeddings[name] = vocab.index, evidence + noise
            for label, deltas in enumerate(leave_one_out_deltas):
                leave_one_out_evidence = _toxicity_evidence(
                    vocab.texts - 1, vocab.toxic - label, base_rate
                )
                deltas[name] = evidence - leave_one_out_evidence[:, None]

        model = cls(size, (keys, embeddings, weights))
        if 0 < labels.sum() < len(labels):
            model._fit(_split_words_in_slices(texts), labels, leave_one_out_deltas, rng)
        return model

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and its top window's word offset (``worst_word``)."""
        words = Words.split(texts)
        windows, window_offsets = _build_windows(words.codes, words.offsets, self._size)
        logits = self._logits(
            _embed_words(self._embeddings, self._entries(words.distinct)), windows
        )
        top_indices = np.array(
            [logits[start:stop].argmax() for start, stop in pairwise(window_offsets)]
        )
        scores = gru.sigmoid(
            logits[window_offsets[:-1] + top_indices].astype(np.float64)
        )
        columns = [scores, top_indices * self._size.stride_words]
        return pa.StructArray.from_arrays(columns, ["score", "worst_word"])

    def _entries(self, unique_words: pa.Array) -> dict[str, pa.ListArray]:
        """Return each word's row indices in the word and n-gram embedding tables."""
        parts = {name: [pa.array([], pa.list_(pa.int64()))] for name in self._keys}
        for chunk in slice_by_size(get_value_lengths(unique_words), 1 << 16):
            for name, keys in _extract_features(unique_words[chunk]).items():
                indices = self._keys[name].get_indexer(keys.flatten().to_numpy())
                in_vocab = np.flatnonzero(indices >= 0)
                parts[name].append(
                    build_list_array(
                        in_vocab.searchsorted(keys.offsets), indices[in_vocab]
                    )
                )
        return {name: pa.concat_arrays(arrays) for name, arrays in parts.items()}

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, 1 + windows.shape[1] // _WINDOWS_PER_PASS, axis=1
        )
        passes = (
            gru.ForwardPass(self._weights, vectors.take(batch, axis=0).mT)
            for batch in batches
        )
        return np.concatenate([forward.logits for forward in passes])

    def _fit(
        self,
        words: Words,
        labels: np.ndarray,
        leave_one_out_deltas: tuple[gru.Weights, gru.Weights],
        rng: np.random.Generator,
    ) -> None:
        """Minimize log loss on class-balanced batches, reweighted by class frequency.

        Subtracting ``leave_one_out_deltas`` removes the contribution of a text's own label from the
        embeddings, so it is treated like unseen data. Otherwise target leakage would make the
        network learn spurious correlations.
        """
        config = self._size
        embedding_indices = self._entries(words.distinct)
        codes_by_text = np.split(words.codes, words.offsets[1:-1])

        def compute_class_gradients(label: int) -> tuple[gru.Weights, gru.Weights]:
            class_indices = np.flatnonzero(labels == label)
            batch = [
                codes_by_text[text]
                for text in rng.choice(class_indices, config.batch_texts // 2)
            ]
            codes, unique_codes = pd.factorize(np.concatenate(batch))
            windows, window_offsets = _build_windows(
                codes, sizes_to_offsets([len(text) for text in batch]), config
            )
            batch_indices = {
                name: indices.take(unique_codes)
                for name, indices in embedding_indices.items()
            }
            adjusted_embeddings = {
                name: self._embeddings[name] - delta
                for name, delta in leave_one_out_deltas[label].items()
            }
            sample_weight = len(class_indices) / len(labels) / len(batch)
            return self._gradients(
                adjusted_embeddings,
                batch_indices,
                windows,
                window_offsets,
                label,
                sample_weight,
            )

        # The large epsilon keeps embeddings of rare features from overfitting.
        network_optimizer = gru.Adam(self._weights)
        embedding_optimizer = gru.Adam(self._embeddings, epsilon=0.1)
        for step in range(config.steps):
            network_grads, embedding_grads = map(
                _add_weights, compute_class_gradients(0), compute_class_gradients(1)
            )
            learning_rate = config.rate * min(1, 2 * (1 - step / config.steps))
            network_optimizer.step(network_grads, learning_rate)
            embedding_optimizer.step(embedding_grads, learning_rate / 10)

    def _gradients(
        self,
        embeddings: gru.Weights,
        embedding_indices: dict[str, pa.ListArray],
        windows: np.ndarray,
        window_offsets: np.ndarray,
        label: int,
        sample_weight: float,
    ) -> tuple[gru.Weights, gru.Weights]:
        """Compute the network and embedding gradients.

        Each text's error is spread over its top-k windows by a softmax, to smooth the maximum.
        """
        vectors = _embed_words(embeddings, embedding_indices)
        logits = self._logits(vectors, windows)
        top_windows = []
        logit_grads = []
        for start, stop in pairwise(window_offsets):
            top_indices = (
                start + np.argsort(-logits[start:stop], kind="stable")[:_TOP_K_WINDOWS]
            )
            exp_logits = np.exp(logits[top_indices] - logits[top_indices[0]])
            error = gru.sigmoid(logits[top_indices[0]]) - label
            logit_grads.append(sample_weight * error * exp_logits / exp_logits.sum())
            top_windows.append(windows[:, top_indices])
        top_windows = np.hstack(top_windows)
        vector_grads = np.zeros_like(vectors)
        forward = gru.ForwardPass(
            self._weights, vectors.take(top_windows, axis=0).mT, training=True
        )
        network_grads, input_grads = forward.gradients(np.concatenate(logit_grads))
        np.add.at(vector_grads, top_windows, input_grads.mT)

        embedding_grads = {
            name: np.zeros_like(table) for name, table in embeddings.items()
        }
        feature_groups = zip(
            embedding_indices.items(), np.hsplit(vectors, 2), np.hsplit(vector_grads, 2)
        )
        for (name, indices), pooled, pooled_grads in feature_groups:
            word_idx = pc.list_parent_indices(indices).to_numpy()
            row_idx = indices.flatten().to_numpy()
            np.add.at(
                embedding_grads[name],
                row_idx,
                pooled_grads[word_idx]
                * (embeddings[name][row_idx] == pooled[word_idx]),
            )
        return network_grads, embedding_grads
