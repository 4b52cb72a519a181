"""Selecting good documents by importance resampling.

Two generative models draw a text's words and word pairs, hashed into buckets, independently: one is
fitted to the documents labelled good, the other to the whole corpus. A document's importance weight is
the ratio of its likelihoods under the two. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement in proportion to their weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import flatten_bytes, iter_batch_ranges
from ludomart.llm.columns import apply_numeric_udf, sanitize_utf8
from ludomart.llm.labels import merge_document_flags, sample_labelled_documents
from ludomart.llm.ordering import with_prefix_sum
from ludomart.llm.runtime import ship_code, workspace
from ludomart.llm.words import mix64, split_words
from ludomart.scratch import materialize

BUCKETS = 2**14
# Each text is scored by a target model fitted without its fold, so labelled texts get no head start.
FOLDS = 4
# A longer text gets the weight of an average passage with so many features, so that length alone decides nothing.
PASSAGE_FEATURES = 512
# The target model leans on the raw one as if it had seen so many more features per bucket.
SMOOTHING = 1.0


@dataclass(frozen=True)
class ImportanceSample:
    """A draw from ``docs``, in which each row has the given ``priority``.

    ``ranking`` has every row's ``doc_id``, its ``log_weight``, its ``priority``, and whether it is ``kept``.
    """

    docs: DataFrame
    priority: Column
    ranking: DataFrame

    def rows(self) -> DataFrame:
        """The whole rows that reach the lowest priority kept, so all copies of a repeated row stay or go together.

        They are weighed again as they are read, which spares joining the corpus to its ranking.
        """
        (lowest,) = self.ranking.filter("kept").agg(F.min("priority")).first()
        return (
            self.docs.limit(0)
            if lowest is None
            else self.docs.filter(self.priority >= lowest)
        )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    loss_ratio: float = 5.0,
    most_labelled: int = 200_000,
    seed: int = 0,
) -> ImportanceSample:
    """Draw the ``k`` documents with the highest priorities, which are their log weights plus the noise.

    The target model is fitted on at most ``most_labelled`` documents whose ``quality`` in ``labels`` is
    set; the raw model counts every document. Without ``k``, it is chosen to fit all labels best, where
    losing a good document costs ``loss_ratio`` times as much as keeping a bad one. If labels of either
    kind are lacking, that keeps every document.

    Every row is ranked, also a repeated one or one without ``doc_id``. Ties go to the smaller id. A
    null text is empty, and a text without words has the log weight 0. Null labels are ignored, and so
    are other columns. The noise depends only on ``doc_id`` and ``seed``.
    """
    known = merge_document_flags(labels, "quality")
    with workspace(docs.sparkSession) as keep:
        weight = log_weight(
            docs,
            sample_labelled_documents(docs, known.filter("quality"), most_labelled),
        )
        weights = docs.select("doc_id", weight.alias("log_weight"))
        scored = materialize(
            weights.withColumn("priority", F.col("log_weight") + gumbel_noise(seed))
        )
        if k is None:
            k = scored.filter(
                F.col("priority")
                >= _find_best_threshold(scored.join(known, "doc_id"), loss_ratio)
            ).count()
        ranked, _ = with_prefix_sum(scored, [F.desc("priority"), "doc_id"], F.lit(1))
        ranking = keep(
            ranked.select(*scored.columns, (F.col("before") < k).alias("kept"))
        )
    return ImportanceSample(docs, weight + gumbel_noise(seed), ranking)


def log_weight(docs: DataFrame, target: DataFrame) -> Column:
    """The log importance weight of a ``text``, which is high if it reads more like ``target`` than like ``docs``."""
    raw = _count_features(docs).sum(axis=0)
    wanted = _count_features(target)
    # Add-one smoothing, less the occurrence being scored, which the target model has not seen either.
    raw = raw.clip(1) / (raw.sum() + BUCKETS)
    held_out = wanted.sum(axis=0) - wanted + SMOOTHING * BUCKETS * raw
    ratios = docs.sparkSession.sparkContext.broadcast(
        np.log(held_out / held_out.sum(axis=1, keepdims=True) / raw)
    )

    def weigh(rows: pa.StructArray) -> np.ndarray:
        owners, features = _extract_hashed_features(*rows.flatten())
        summed = np.bincount(owners, ratios.value.ravel()[features], len(rows))
        return (
            summed
            * PASSAGE_FEATURES
            / np.bincount(owners, minlength=len(rows)).clip(PASSAGE_FEATURES)
        )

    return apply_numeric_udf(docs.sparkSession, F.struct(*_text_and_fold()), weigh)


def gumbel_noise(seed: int) -> Column:
    """A standard Gumbel draw for each ``doc_id``, which is the same when a lost task runs again."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    return -F.log(-F.log(uniform))


def _text_and_fold() -> list[Column]:
    return [
        sanitize_utf8().alias("text"),
        F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
    ]


def _extract_hashed_features(
    texts: pa.Array, folds: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """For every word and word pair, the number of its text, and its bucket counted on through the folds.

    A pair is hashed by the difference of its words' hashes, so all doubled words share one bucket.
    """
    words = split_words(texts, marks_apart=True)
    hashes, owners = words.hashes(), words.owners()
    is_pair = owners[1:] == owners[:-1]
    buckets = (
        np.concatenate((hashes, mix64(np.diff(hashes)[is_pair]))).view(np.int64)
        & BUCKETS - 1
    )
    owners = np.concatenate((owners, owners[1:][is_pair]))
    return owners, (folds.to_numpy() * BUCKETS)[owners] + buckets


def _count_features(docs: DataFrame) -> np.ndarray:
    """The count of every bucket in every fold. Each task sends its totals once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FOLDS * BUCKETS, np.int64)
        for batch in batches:
            for start, end in iter_batch_ranges(
                np.diff(flatten_bytes(batch["text"])[1]), 2**20
            ):
                np.add.at(
                    counts, _extract_hashed_features(*batch[start:end].columns)[1], 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    ship_code(docs.sparkSession)
    in_tasks = docs.select(*_text_and_fold()).mapInArrow(
        count, "feature long, count long"
    )
    features, counts = in_tasks.groupBy("feature").sum("count").toArrow().columns
    return np.bincount(features.to_numpy(), counts.to_numpy(), FOLDS * BUCKETS).reshape(
        FOLDS, BUCKETS
    )


def _find_best_threshold(labelled: DataFrame, loss_ratio: float) -> float:
    """The middle one of the whole priorities that cost least as a cut. Weights are bounded, so these are few."""
    gain = F.when(F.col("quality"), -loss_ratio).otherwise(1.0)
    gains = dict(labelled.groupBy(F.floor("priority")).agg(F.sum(gain)).collect())
    levels = range(min(gains, default=0), max(gains, default=0) + 1)
    gained = np.cumsum([gains.get(level, 0.0) for level in levels])
    if gained.max() <= 0 or min(gains.values()) > 0:
        return -math.inf
    best = np.flatnonzero(gained == gained.max())
    return levels[best[len(best) // 2]] + 1
