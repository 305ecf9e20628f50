"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal updates (McMahan et al., "Ad click prediction: a view from the
trenches", 2013), whose L1 term leaves most weights at zero. Each task trains on one shard of the
examples. FTRL's state is additive over examples, so Spark merges the shards by summing it.

Words are case-sensitive runs of letters and digits, or of other visible characters. A text's
features are the square roots of its n-grams' relative frequencies. Repeated n-grams also count
towards one bucket per n-gram length, so the model can detect repetition of unseen words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from touchline.llm.ragged import RaggedArray
from touchline.llm.selection import sample_labelled_texts
from touchline.llm.tasks import ship_package, compute_text_column
from touchline.llm.words import WORD_OR_SYMBOL_CLASSES, TokenizedTexts
from touchline.session import estimate_partition_count
from touchline.sources.scratch import temporary_table

MAX_EXAMPLES = 30_000

_BYTES_PER_SHARE = 2 << 20


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-gram feature hasher. Bucket 0 is the intercept, and bucket ``n`` holds repeated n-grams."""

    longest_ngram: int = 3
    buckets: int = 1 << 20

    def of(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the texts' sparse feature vectors in COO format: rows, buckets and values."""
        words = TokenizedTexts.split(texts, WORD_OR_SYMBOL_CLASSES)
        rows = np.arange(len(texts))
        reserved = self.longest_ngram + 1
        parts = [(rows, np.zeros_like(rows), np.ones(len(rows)))]
        for n in range(1, reserved):
            ngrams = words.ngrams(n)
            distinct, counts = ngrams.sorted().runs()
            total = np.maximum(ngrams.sizes, 1)
            buckets = reserved + (distinct.values >> 32).view(np.int64) % (
                self.buckets - reserved
            )
            parts.append(
                (distinct.rows, buckets, np.sqrt(counts / distinct.spread(total)))
            )
            parts.append(
                (rows, np.full_like(rows, n), (ngrams.sizes - distinct.sizes) / total)
            )
        return tuple(map(np.concatenate, zip(*parts)))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-bucket learning rate of ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 6

    def learn(
        self, vectors: RaggedArray, values: np.ndarray, labels: np.ndarray
    ) -> pa.Table:
        """Run FTRL updates, where each row of ``vectors`` holds one example's distinct buckets.

        Returns each ``bucket`` with its accumulated ``linear`` and ``quadratic`` terms.
        """
        buckets, bucket_indices = np.unique(vectors.values, return_inverse=True)
        linear = np.zeros(len(buckets))
        grad_norms = np.zeros(len(buckets))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example in rng.permutation(len(labels)):
                row_slice = slice(*vectors.bounds[example : example + 2])
                indices = bucket_indices[row_slice]
                x = values[row_slice]
                z, norm = linear[indices], grad_norms[indices]
                weights = self.weights(z, (self.beta + norm) / self.alpha)
                gradient = (logistic(weights @ x) - labels[example]) * x
                grad_norms[indices] = new_norm = np.sqrt(
                    norm * norm + gradient * gradient
                )
                linear[indices] = (
                    z + gradient - (new_norm - norm) / self.alpha * weights
                )
        return pa.table(
            {"bucket": buckets, "linear": linear, "quadratic": grad_norms / self.alpha}
        )

    def weights(self, linear: np.ndarray, quadratic: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the accumulated, regularised loss."""
        return (np.clip(linear, -self.l1, self.l1) - linear) / (quadratic + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """Sparse logistic regression model that stores only non-zero weights and their buckets."""

    features: HashedNgramFeatures
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        rows, buckets, values = self.features.of(texts)
        return pa.array(logistic(np.bincount(rows, self._by_bucket[buckets] * values)))

    @cached_property
    def _by_bucket(self) -> np.ndarray:
        return np.bincount(self.buckets, self.weights, self.features.buckets).astype(
            np.float32
        )


def logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Fit a model for the binary column ``label`` of ``labels`` on at most ``max_examples`` ids.

    See :func:`sample_labelled_texts` for how nulls, duplicates and conflicting labels are handled.
    With no training examples, the model scores every text 0.5.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        rows, buckets, values = features.of(shard["text"].combine_chunks())
        flat_indices, inverse = np.unique(
            rows * features.buckets + buckets, return_inverse=True
        )
        vectors = RaggedArray.of_sizes(
            flat_indices % features.buckets,
            np.bincount(flat_indices // features.buckets),
        )
        state = optimizer.learn(
            vectors, np.bincount(inverse, values), shard["label"].to_numpy()
        )
        return state.filter(np.abs(state["linear"].to_numpy()) > optimizer.l1)

    spark = docs.sparkSession
    ship_package(spark)
    with temporary_table(
        spark, sample_labelled_texts(docs, labels, label, max_examples)
    ) as examples:
        total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_shards = max(1, math.ceil(total_bytes / _BYTES_PER_SHARE))
        state = (
            examples.withColumn("share", pmod(xxhash64("text"), lit(num_shards)))
            .repartition(estimate_partition_count(spark, num_shards, 1), "share")
            .groupBy("share")
            .applyInArrow(train_shard, "bucket bigint, linear double, quadratic double")
            .groupBy("bucket")
            .agg(
                *(
                    F.sum(col(term).cast("decimal(28,12)"))
                    for term in ("linear", "quadratic")
                )
            )
            .toArrow()
        )
    linear, quadratic = (
        sums.cast(pa.float64()).to_numpy() for sums in state.columns[1:]
    )
    weights = optimizer.weights(
        linear, quadratic + num_shards * optimizer.beta / optimizer.alpha
    )
    return QualityModel(
        features, state["bucket"].to_numpy()[weights != 0], weights[weights != 0]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, based only on each row's full text.

    A null or empty text is scored by the intercept alone, and duplicate rows get equal scores. An
    existing ``score`` column is replaced, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = compute_text_column(
        docs, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return docs.withColumn("score", score)
