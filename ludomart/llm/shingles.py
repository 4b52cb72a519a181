"""TF-IDF vectors of word shingles and their weighted MinHash signatures."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ludomart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    run_starts,
)
from ludomart.llm.census import HashAggregation
from ludomart.llm.words import HASH_MULTIPLIER, mix64, hash_ngrams, split_words

_SCHEMA = "doc_id long, total double, rarity double, shingles binary, weights binary, bands array<long>"
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercased words. Its weight in a document is its term
    frequency times ``idf_floor + log(N / df) / log(N)``. The floor matters for large near-duplicate clusters,
    whose shared shingles are frequent because of the cluster itself but must still outweigh the edits.

    With the default banding, a pair exactly at the threshold is a candidate with probability 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 1.0
    bands: int = 24
    band_rows: int = 5
    seed: int = 0

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the weighted Jaccard similarity meets the threshold, within floating-point tolerance."""
        return intersection >= (self.threshold - 1e-12) * union


def compute_signatures(
    docs: DataFrame, resemblance: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Compute signatures for documents that share enough weight with the corpus to have a near duplicate.

    Each row has the document's ``total`` weight, its mean IDF (``rarity``), the packed ``shingles`` that
    also occur in other documents with their ``weights``, and one LSH key per band in ``bands``.
    """
    aggregation = HashAggregation(
        {"documents": np.uint32},
        np.uint32,
        partial(_document_frequencies, size=resemblance.shingle_words),
        lambda starts, documents: np.add.reduceat(
            documents, starts, dtype=np.int64
        ).clip(max=2**32 - 1),
    )
    return aggregation.take(
        docs,
        partial(
            _compute_block_signatures, resemblance=resemblance, corpus=docs.count()
        ),
        _SCHEMA,
        block_bytes,
    )


def consistent_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int, seed: int
) -> np.ndarray:
    """Run Ioffe's improved consistent weighted sampling (ICWS), hashing each sampled shingle with its level.

    The probability that two vectors produce the same sample equals their weighted Jaccard similarity.
    """
    salts = mix64(
        np.arange(1, 5 * num_samples + 6, dtype=np.uint64) * HASH_MULTIPLIER
        + np.uint64(seed)
    )
    multipliers = (salts[5:] | 1).astype(np.uint32).reshape(5, num_samples, 1)
    min_ranks = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    sample_indices = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
        draws = (
            mix64(batch + salts[:5, None, None]).astype(np.uint32) * multipliers >> 8
            | 1
        )
        uniform = draws.view(np.int32).astype(np.float32) * 2.0**-24
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        phase = uniform[4]
        level = np.floor(
            np.log(weights[start : start + len(batch)], dtype=np.float32) / step + phase
        )
        rank = np.log(scale) - step * (level - phase + 1)
        argmin = rank.argmin(axis=1)
        batch_samples = mix64(
            batch[argmin]
            + level[sample_indices, argmin].astype(np.int64).view(np.uint64)
        )
        samples = np.where(
            rank[sample_indices, argmin] < min_ranks, batch_samples, samples
        )
        min_ranks = np.minimum(rank[sample_indices, argmin], min_ranks)
    return samples


def _term_frequencies(block: pa.Table, size: int) -> tuple[np.ndarray, ...]:
    """Return the block's distinct shingles and sparse term frequencies: document indices, shingle indices, counts."""
    words = split_words(pc.utf8_lower(block["text"]))
    shingles, offsets = hash_ngrams(words.hashes(), words.bounds, size)
    vocabulary, shingle_indices = np.unique(shingles, return_inverse=True)
    pairs = np.sort(
        np.repeat(np.arange(len(block)), np.diff(offsets)) << 32 | shingle_indices
    )
    starts = run_starts(pairs)
    return (
        vocabulary,
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _document_frequencies(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, _, shingle_indices, _ = _term_frequencies(block, size)
    return vocabulary, np.bincount(shingle_indices)


def _compute_block_signatures(
    block: pa.Table, frequencies: np.ndarray, resemblance: MinHashConfig, corpus: int
) -> pa.Table:
    vocabulary, doc_indices, shingle_indices, counts = _term_frequencies(
        block, resemblance.shingle_words
    )
    idf = resemblance.idf_floor + np.log(corpus / frequencies).clip(0) / np.log(
        max(corpus, 2)
    )
    weights, is_shared = counts * idf[shingle_indices], frequencies[shingle_indices] > 1
    total_weight, shared_weight, num_shingles = (
        np.bincount(doc_indices, values, len(block))
        for values in (weights, weights * is_shared, counts)
    )
    is_candidate = (shared_weight > 0) & resemblance.holds(shared_weight, total_weight)
    keep_mask = is_shared & is_candidate[doc_indices]
    shingles, weights = vocabulary[shingle_indices[keep_mask]], weights[keep_mask]
    offsets = lengths_to_offsets(
        np.bincount(doc_indices[keep_mask], minlength=len(block))[is_candidate]
    )
    samples = np.zeros(
        (len(offsets) - 1, resemblance.bands, resemblance.band_rows), np.uint64
    )
    for signature, start, end in zip(samples, offsets, offsets[1:]):
        signature.flat = consistent_weighted_samples(
            shingles[start:end], weights[start:end], signature.size, resemblance.seed
        )
    band_keys = np.arange(resemblance.bands, dtype=np.uint64)
    for row in range(resemblance.band_rows):
        band_keys = mix64(band_keys + samples[:, :, row])
    return pa.table(
        {
            "doc_id": block["doc_id"].filter(is_candidate),
            "total": total_weight[is_candidate].astype(float),
            "rarity": total_weight[is_candidate] / num_shingles[is_candidate],
            "shingles": to_binary_array(shingles, offsets),
            "weights": to_binary_array(weights, offsets),
            "bands": to_list_array(
                band_keys.ravel().view(np.int64),
                np.arange(len(offsets)) * resemblance.bands,
            ),
        }
    )
