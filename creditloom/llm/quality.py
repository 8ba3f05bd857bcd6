"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed n-gram counts: a target model on the documents labelled
as good, and a raw model on the whole corpus. A document's importance weight is the ratio of its
probabilities under the two models. Adding Gumbel noise to the log weights and keeping the top k
samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.gram_features import compute_ngram_buckets
from creditloom.llm.staging import checkpoint_stage
from creditloom.operators.quantiles import exact_quantiles

# Log ratios are summed in fixed point at this resolution, so weights do not depend on batching.
_RATIO_UNIT = 2.0**-24


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for importance resampling.

    Both models are smoothed with a pseudocount of ``prior_count`` in each of 2 ** ``bucket_bits``
    buckets. Log weights of texts longer than ``passage_words`` are normalized to that length, so
    length does not inflate the score. Fitting uses at most ``max_labelled`` labelled documents,
    sampled by hash; the raw model and the resampling cover all documents. If ``keep_share`` is not
    set, k is the number of documents above the decision boundary learned from the labels.
    """

    bucket_bits: int = 16
    prior_count: float = 30.0
    passage_words: int = 128
    max_labelled: int = 200_000
    keep_share: float | None = None
    seed: int = 0


@dataclass(frozen=True)
class SelectionModel:
    """A fitted selection model: per-bucket log ratios and the top-k Gumbel key threshold."""

    settings: ResamplingConfig
    log_ratios: np.ndarray
    least_key: float
    weighed: DataFrame

    def decisions(self) -> DataFrame:
        """Return doc_id, n_words, log_weight, gumbel_key and keep for each row used in fitting."""
        return self.weighed.withColumn("keep", self._is_drawn())

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows of ``docs`` with all their columns, without a shuffle."""
        weighted = _with_importance_weights(
            docs, self.log_ratios, self.settings, F.struct("*").alias("row")
        )
        # Use a generator rather than a filter, which would make Spark recompute the weights.
        return weighted.select(F.inline(F.when(self._is_drawn(), F.array("row"))))

    def _is_drawn(self) -> Column:
        return F.coalesce(F.col("gumbel_key") >= self.least_key, F.lit(False))


def fit_selection(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> SelectionModel:
    """Fit both models on docs (doc_id, text) and labels (doc_id, quality 0 or 1); sample the top k.

    A text that is null or has no words gets a null weight and is never selected. Duplicate rows
    each count; they share a key and are selected together, even if that exceeds k. A row with a
    null doc_id is unlabelled. Null labels are ignored, and conflicting labels resolve to the lower
    value. With no negative labels, k covers all documents. Other columns are ignored, and empty
    input yields no rows.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    resolved_labels = labels_by_doc.agg(
        (F.min(F.col("quality").cast("int")) > 0).alias("is_good")
    )
    hash_ordered_labels = resolved_labels.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
    )
    sampled_labels = F.broadcast(
        checkpoint_stage(hash_ordered_labels.limit(settings.max_labelled))
    )

    docs_with_labels = docs.select("doc_id", "text").join(
        sampled_labels, "doc_id", "left"
    )
    log_ratios = _fit_log_ratios(
        docs_with_labels, settings.bucket_bits, settings.prior_count
    )
    weighted = checkpoint_stage(_with_importance_weights(docs, log_ratios, settings))
    examples = (
        weighted.join(sampled_labels, "doc_id")
        .select("log_weight", "is_good")
        .dropna()
        .toArrow()
    )
    boundary = _find_decision_boundary(
        examples["log_weight"].to_numpy(), examples["is_good"].to_numpy()
    )
    is_predicted_good = F.col("log_weight") > boundary
    total, k = weighted.agg(
        F.count("log_weight"), F.count_if(is_predicted_good)
    ).first()
    if settings.keep_share is not None:
        k = round(settings.keep_share * total)
    return SelectionModel(
        settings, log_ratios, _find_top_k_threshold(weighted, k, total), weighted
    )


def _fit_log_ratios(
    docs_with_labels: DataFrame, bucket_bits: int, prior_count: float
) -> np.ndarray:
    """Compute the smoothed log ratio of target to raw n-gram frequency for each bucket.

    Counts are pre-aggregated per task, so each task's shuffle output is bounded by the bucket count.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bucket_bits, np.int64)
        for batch in batches:
            for rows in arrays.chunk_by_bytes(batch["text"]):
                ngram_buckets, offsets = compute_ngram_buckets(
                    batch["text"][rows], bucket_bits
                )
                label_offsets = np.repeat(
                    np.asarray(batch["is_good"][rows]) << bucket_bits, np.diff(offsets)
                )
                counts += np.bincount(
                    (np.stack(ngram_buckets) + label_offsets).ravel(),
                    minlength=len(counts),
                )
        non_target, target = counts.reshape(2, -1)
        raw = non_target + target
        used_buckets = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "raw": raw[used_buckets],
                "target": target[used_buckets],
            }
        )

    inputs = docs_with_labels.select(F.col("text").cast("string"), "is_good").fillna(
        {"is_good": False}
    )
    partial_counts = inputs.mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, raw, target = (column.to_numpy() for column in totals.columns)
    # Rescale the raw counts to the target total so that the prior smooths both models equally.
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(1 << bucket_bits)
    log_ratios[buckets] = np.log((target + prior_count) / (expected + prior_count))
    return log_ratios


def _with_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingConfig,
    *passthrough_columns: Column,
) -> DataFrame:
    quantized_ratios = np.rint(log_ratios / _RATIO_UNIT).astype(np.int64)
    bucket_bits = settings.bucket_bits

    @F.arrow_udf("n_words long, units long")
    def sum_log_ratios(texts: pa.Array) -> pa.Array:
        sums = np.zeros((2, len(texts)), np.int64)
        for rows in arrays.chunk_by_bytes(texts):
            ngram_buckets, offsets = compute_ngram_buckets(texts[rows], bucket_bits)
            word_ratios = sum(quantized_ratios[buckets] for buckets in ngram_buckets)
            sums[:, rows] = np.diff(offsets), arrays.segment_sums(word_ratios, offsets)
        return pa.StructArray.from_arrays(list(sums), ["n_words", "units"])

    text = F.col("text").cast("string")
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", text), 12
    )
    gumbel_noise = -F.log(-F.log((random_bits + 0.5) / 2.0**52))
    summed = docs.select(
        "doc_id",
        *passthrough_columns,
        sum_log_ratios(text).alias("sums"),
        gumbel_noise.alias("noise"),
    )
    n_words = F.col("sums.n_words")
    n_passages = F.greatest(n_words / settings.passage_words, F.lit(1.0))
    log_weight = F.when(n_words > 0, F.col("sums.units") * _RATIO_UNIT / n_passages)
    weight_columns = {
        "n_words": n_words,
        "log_weight": log_weight,
        "gumbel_key": log_weight + F.col("noise"),
    }
    return summed.withColumns(weight_columns).drop("sums", "noise")


def _find_decision_boundary(log_weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the midpoint of the lowest gap between weights that minimizes misclassifications."""
    unique_weights, inverse = np.unique(log_weights, return_inverse=True)
    error_deltas = np.bincount(inverse, np.where(is_good, 1, -1), len(unique_weights))
    best_split = np.argmin(np.append(0, np.cumsum(error_deltas)))
    if best_split in (0, len(unique_weights)):
        return math.inf if best_split else -math.inf
    return float(unique_weights[best_split - 1 : best_split + 1].mean())


def _find_top_k_threshold(weighted: DataFrame, k: int, total: int) -> float:
    """Return an exact threshold between the k-th highest key and the next, without sorting."""
    if not 0 < k < total:
        return math.inf if k <= 0 else -math.inf
    probability = (total - k - 0.5) / (total - 1)
    return exact_quantiles(weighted, ["gumbel_key"], [probability])[
        "gumbel_key"
    ].quantiles[probability]
