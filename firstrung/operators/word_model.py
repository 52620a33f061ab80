"""Bag-of-words naive Bayes classifier over full texts.

Training is one scan that counts words per class, and scoring is another. No text is shuffled and
nothing is cached, whereas MLlib's classifiers would persist feature vectors larger than the texts.
The model is built from exact counts, so scores are independent of row order and partitioning.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Words are hashed into this many buckets, which bounds a model at 1 MB per class.
NUM_BUCKETS = 2**18
# A word's count in a class is treated as noise within this many standard deviations of expectation.
_NOISE_SIGMAS = 2

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class WordModel:
    """Fitted model holding the training row count and word bucket weights for each class."""

    texts: Sequence[str]
    class_rows: np.ndarray
    weights: np.ndarray

    def scores(self) -> Column:
        """Return an array of unnormalized log probabilities per class; -inf for unseen classes."""
        weights = self.weights
        with np.errstate(divide="ignore"):
            log_priors = np.log(self.class_rows)

        @arrow_udf("array<double>")
        def score(*texts: pa.Array) -> pa.Array:
            row_indices, buckets = _distinct_words(texts)
            log_likelihoods = [
                np.bincount(row_indices, weight[buckets], len(texts[0]))
                for weight in weights
            ]
            log_probs = (np.column_stack(log_likelihoods) + log_priors).ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(log_probs) + 1, len(log_priors)), log_probs
            )

        return score(*self.texts)


def fit_word_model(
    df: DataFrame, texts: Sequence[str], label: Column, classes: int
) -> WordModel:
    """Fit a model of `label` (0 to `classes` - 1) on text columns. Null text is treated as empty."""
    num_word_cells = classes * NUM_BUCKETS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_word_cells + classes, np.int64)
        for batch in batches:
            labels = batch.column(0).to_numpy()
            row_indices, buckets = _distinct_words(batch.columns[1:])
            cells = np.concatenate(
                [labels[row_indices] * NUM_BUCKETS + buckets, num_word_cells + labels]
            )
            counts += np.bincount(cells, minlength=len(counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    cell_counts = (
        df.select(label.cast("bigint").alias("label"), *texts)
        .mapInArrow(count_words, "cell bigint, rows bigint")
        .groupBy("cell")
        .agg(F.sum("rows").alias("rows"))
        .toArrow()
    )
    totals = np.zeros(num_word_cells + classes)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["rows"].to_numpy()
    return WordModel(
        texts,
        totals[num_word_cells:],
        _compute_weights(totals[:num_word_cells].reshape(classes, -1)),
    )


def _compute_weights(counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of observed to expected counts for each class and word.

    Counts are first shrunk towards their expected values. Otherwise the many uninformative words in
    a long text would outweigh the few discriminative ones.
    """
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (
        counts.sum() + len(counts)
    )
    expected = class_shares * counts.sum(axis=0)
    noise_threshold = _NOISE_SIGMAS * np.sqrt(expected * (1 - class_shares))
    shrunk_counts = counts - np.clip(
        counts - expected, -noise_threshold, noise_threshold
    )
    return np.log((shrunk_counts + class_shares) / (expected + class_shares)).astype(
        np.float32
    )


def _distinct_words(texts: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct (row index, word bucket) pairs. A word has one bucket per column.

    Tokens are lowercased and stripped of punctuation except '+' and '#', as in C++ and C#. Each
    distinct token is normalized and hashed once per batch rather than once per occurrence.
    """
    pairs = []
    for column_index, column in enumerate(texts):
        tokens = pc.ascii_split_whitespace(column.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        words = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pN+#]", ""
        )
        hashes = pd.util.hash_array(
            words.to_numpy(zero_copy_only=False), categorize=False
        )
        buckets = ((hashes + column_index) % NUM_BUCKETS).astype(np.int64)
        row_indices = pc.list_parent_indices(tokens).to_numpy()
        pairs.append(row_indices * NUM_BUCKETS + buckets[encoded.indices.to_numpy()])
    sorted_pairs = np.sort(np.concatenate(pairs))
    return np.divmod(sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0], NUM_BUCKETS)
