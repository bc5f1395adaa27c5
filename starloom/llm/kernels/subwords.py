"""A softmax classifier over averaged embeddings of hashed n-grams (Joulin et al., 2017)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.kernels.arrays import matrix
from starloom.llm.kernels.text import (
    GOLDEN_RATIO_64,
    Characters,
    chunk_texts,
    hash_spans,
    hash_windows,
    to_list_array,
    mix64,
)

# Number of slices the parameter vector is split into when shuffled between tasks.
N_SLICES = 16


@dataclass(frozen=True)
class SubwordConfig:
    """Model architecture and training hyperparameters."""

    bucket_bits: int = 17
    n_dimensions: int = 8
    n_classes: int = 2
    character_orders: tuple[int, ...] = (2, 4)
    n_steps: int = 6000
    learning_rate: float = 1.0
    seed: int = 42

    def n_grams(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram type, yield the hash buckets of all its occurrences and each text's offset into them.

        Hashing is case-sensitive. All bigrams of a repeated word share a bucket, so repetition is learned as a feature.
        """
        characters = Characters.of(texts)
        starts, ends = characters.words()
        offsets = starts.searchsorted(characters.offsets)
        word_hashes = hash_spans(characters.values, starts, ends)
        previous_hashes = np.roll(word_hashes, 1)
        previous_hashes[offsets[offsets < len(word_hashes)]] = 0
        for hashes in (
            word_hashes,
            mix64(previous_hashes * GOLDEN_RATIO_64 + word_hashes)
            * (previous_hashes != word_hashes),
        ):
            yield (hashes >> (64 - self.bucket_bits)).view(np.int64), offsets
        for hashes in hash_windows(characters.values, self.character_orders):
            yield (hashes[: characters.offsets[-1]] >> (32 - self.bucket_bits)).view(
                np.int32
            ), characters.offsets

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and the output layer as views of the flat parameter vector."""
        rows = parameters.reshape(-1, self.n_dimensions)
        return rows[: -self.n_classes], rows[-self.n_classes :]

    def initial_parameters(self) -> np.ndarray:
        """Return class-neutral initial parameters. All shards share them so that their results can be averaged."""
        parameters = np.zeros(
            ((1 << self.bucket_bits) + self.n_classes) * self.n_dimensions, np.float32
        )
        _, output_layer = self.unpack(parameters)
        output_layer[:] = np.random.default_rng(self.seed).standard_normal(
            output_layer.shape
        )
        output_layer /= np.linalg.norm(output_layer, axis=1, keepdims=True)
        return parameters

    def train_shard(self, shard: pa.Table) -> pa.Table:
        """Train on one shard of labelled texts using stochastic gradient descent with cross-entropy loss.

        Each layer's update is normalized by the squared norm of its input, so that short and long texts change
        the prediction by a similar amount.
        """
        shard = shard.sort_by([("rank", "ascending"), ("text", "ascending")])
        bags = [
            bag for texts in chunk_texts(shard["text"]) for bag in self._bags(texts)
        ]
        one_hot_labels = np.eye(self.n_classes, dtype=np.float32)[
            shard["label"].to_numpy()
        ]
        parameters = self.initial_parameters()
        embeddings, output_layer = self.unpack(parameters)
        example_indices = np.resize(np.arange(len(bags)), max(self.n_steps, len(bags)))
        for step, i in enumerate(
            np.random.default_rng(self.seed).permutation(example_indices)
        ):
            buckets, weights = bags[i]
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            error = (
                self.learning_rate
                * (1 - step / len(example_indices))
                * (one_hot_labels[i] - softmax(output_layer @ hidden))
            )
            embeddings[buckets] = (
                vectors
                + (weights / (weights @ weights))[:, None]
                @ (error @ output_layer)[None]
            )
            output_layer += np.outer(error, hidden) / (len(bags) + hidden @ hidden)
        return pa.table(
            {
                "slice": np.arange(N_SLICES),
                "values": to_list_array(np.array_split(parameters, N_SLICES)),
            }
        )

    def probabilities(
        self, bucket_logits: np.ndarray, texts: Sequence[str]
    ) -> pa.Array:
        """Return each text's class probabilities from precomputed logits (the output layer applied to each embedding)."""
        logits = np.zeros((len(texts), self.n_classes))
        n_types = 0
        for buckets, offsets in self.n_grams(texts):
            counts = np.diff(offsets)
            nonempty = np.flatnonzero(counts)
            for class_logits, class_bucket_logits in zip(logits.T, bucket_logits):
                class_logits[nonempty] += (
                    np.add.reduceat(
                        class_bucket_logits.take(buckets), offsets[nonempty]
                    )
                    / counts[nonempty]
                )
            n_types += 1
        return to_list_array(softmax(logits / n_types))

    def _bags(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their averaging weights, with all n-gram types weighted equally."""
        ngrams_by_type = list(self.n_grams(texts))
        for i in range(len(texts)):
            text_buckets = [
                buckets[offsets[i] : offsets[i + 1]]
                for buckets, offsets in ngrams_by_type
            ]
            counts = np.array([len(buckets) for buckets in text_buckets])
            unique_buckets, inverse = np.unique(
                np.concatenate(text_buckets, dtype=np.int32), return_inverse=True
            )
            weights = np.bincount(
                inverse,
                np.repeat(1 / (len(ngrams_by_type) * np.maximum(counts, 1)), counts),
            )
            yield unique_buckets, weights.astype(np.float32)


def average_slice(shard_slices: pa.Table) -> pa.Table:
    """Average one parameter slice across shards."""
    mean = matrix(shard_slices["values"]).mean(axis=0).astype(np.float32)
    return pa.table(
        {"slice": shard_slices["slice"][:1], "values": to_list_array([mean])}
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
