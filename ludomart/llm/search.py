"""Exact top-k search by inner product, with MaxScore over sharded posting lists."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ludomart.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    expand_ranges,
    run_starts,
)
from ludomart.llm.columns import deduplicate_by_key, is_finite_vector
from ludomart.llm.runtime import ship_code
from ludomart.operators.ranks import top_n_per_group

# Approximate number of postings per index shard and per query block.
SHARD_POSTINGS = 2**20
BLOCK_POSTINGS = 2**16
# Number of essential posting lists to scan between updates of the top-k score threshold.
_LISTS_PER_THRESHOLD_UPDATE = 8


def embeddings_to_terms(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize dense vectors: dimension ``d`` of ``embedding`` becomes term ``d`` with weight ``floor(scale * x)``.

    ``vec_id`` is renamed to ``id``. Vectors that are null or contain a null or non-finite component are dropped.
    """
    return embeddings.filter(is_finite_vector(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda _, dimension: dimension).alias("terms"),
        F.transform(
            "embedding", lambda component: F.floor(component.cast("double") * scale)
        ).alias("weights"),
    )


def search_top_k(
    corpus: DataFrame, queries: DataFrame, k: int, shard_postings: int = SHARD_POSTINGS
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an ``id``, distinct integer ``terms``, and an equal number of integer ``weights``,
    which may be negative. Both are scanned twice. Every row except the one with the query's own id is a
    candidate, and scores 0 if it shares no terms. Ties are broken by ascending id. Each query block is
    searched against each shard, and only the per-shard top-k results are merged.

    Rows with a null anywhere in these columns are dropped, and duplicate ids keep the greatest row.
    Scores that would overflow are clamped to the range of a long.
    """
    ship_code(corpus.sparkSession)
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    partition_counts = {
        "shard": _estimate_partition_count(corpus, shard_postings),
        "block": _estimate_partition_count(queries, BLOCK_POSTINGS),
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        partitioned_df = deduplicate_by_key(df, "id").withColumn(
            partition_col,
            F.pmod(F.xxhash64("id"), F.lit(partition_counts[partition_col])).cast(
                "int"
            ),
        )
        return partitioned_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))),
        ).groupBy(*partition_counts)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        index = Shard.of(shard)
        (terms, offsets), (weights, _) = flatten_lists(
            query_block["terms"]
        ), flatten_lists(query_block["weights"])
        results = [np.empty((3, 0), np.int64)]
        for query_id, start, end in zip(
            query_block["id"].to_numpy(), offsets, offsets[1:]
        ):
            ids, scores = index.best(
                terms[start:end], weights[start:end], k, without=query_id
            )
            results.append(np.stack((np.full(len(ids), query_id), ids, scores)))
        return pa.table(
            list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
        )

    cogrouped = partition_and_replicate(corpus, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    matches_df = cogrouped.applyInArrow(
        search_shard, "query_id long, id long, score long"
    )
    top_k_df = top_n_per_group(
        matches_df, ["query_id"], [F.desc("score"), F.col("id")], k
    )
    return top_k_df.select("query_id", F.col("position").alias("rank"), "id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    has_no_nulls = F.forall("terms", F.isnotnull) & F.forall("weights", F.isnotnull)
    typed_df = df.select(
        F.col("id").cast("long"), "terms", F.col("weights").cast("array<long>")
    )
    return typed_df.filter(
        F.col("id").isNotNull() & has_no_nulls & (F.size("terms") == F.size("weights"))
    )


def _estimate_partition_count(df: DataFrame, postings_per_partition: int) -> int:
    return (
        df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    ) // postings_per_partition + 1


class Shard(NamedTuple):
    """Forward index and inverted index (one posting list per term) of a shard, with rows numbered in id order."""

    ids: np.ndarray
    row_bounds: np.ndarray
    row_lists: np.ndarray
    row_weights: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        table = table.sort_by("id")
        (terms, row_offsets), (weights, _) = flatten_lists(
            table["terms"]
        ), flatten_lists(table["weights"])
        order = np.argsort(terms, kind="stable")
        starts = run_starts(terms[order])
        vocabulary = terms[order[starts]]
        rows = np.repeat(np.arange(len(table)), np.diff(row_offsets))
        forward_index = (
            table["id"].to_numpy(),
            row_offsets,
            np.searchsorted(vocabulary, terms),
            weights,
        )
        min_max_weights = (
            ufunc.reduceat(weights[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            *forward_index,
            vocabulary,
            np.append(starts, len(order)),
            rows[order],
            weights[order],
            *min_max_weights
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, without: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows using term-at-a-time MaxScore.

        Posting lists are processed in descending order of their score upper bound. A list is essential, and
        fully scanned, while an unseen row could still reach the threshold, a score that ``k`` rows are
        known to reach. Non-essential lists are only probed for the candidates that can still reach it.
        """
        list_ids, query = self._query(terms, weights)
        upper_bounds = np.maximum(
            np.maximum(
                query[list_ids] * self.lowest[list_ids],
                query[list_ids] * self.highest[list_ids],
            ),
            0,
        )
        order = np.argsort(-upper_bounds, kind="stable")
        list_ids = list_ids[order]
        remaining_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)
        candidates = np.flatnonzero(self.ids != without)
        scores = np.zeros(len(self.ids), query.dtype)
        threshold, num_essential = None, 0
        while num_essential < len(list_ids) and (
            threshold is None or remaining_bounds[num_essential] >= threshold
        ):
            rows, posting_weights = self._postings(list_ids[num_essential])
            np.add.at(
                scores, rows, query[list_ids[num_essential], None] * posting_weights
            )
            num_essential += 1
            if (
                num_essential % _LISTS_PER_THRESHOLD_UPDATE == 1
                and len(candidates) >= k
            ):
                kth_score = self._scores(
                    candidates[np.argpartition(scores[candidates], -k)[-k:]], query
                ).min()
                threshold = (
                    kth_score if threshold is None else max(threshold, kth_score)
                )
        scores = scores[candidates]
        for list_id, remaining_bound in zip(
            list_ids[num_essential:], remaining_bounds[num_essential:]
        ):
            is_competitive = scores + remaining_bound >= threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive] + query[list_id, None] * self._probe(
                list_id, candidates
            )
        scores = scores.clip(-(2**63) + 1, 2**63 - 1).astype(np.int64)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def _query(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's posting list ids and dense weight vector, using Python ints if int64 could overflow."""
        indices = np.searchsorted(self.terms, terms)
        in_vocabulary = indices < np.searchsorted(self.terms, terms, side="right")
        list_ids = indices[in_vocabulary]
        weights = weights[in_vocabulary]
        max_abs_weights = np.maximum(
            -self.lowest[list_ids].astype(float), self.highest[list_ids]
        )
        query = np.zeros(
            len(self.terms),
            (
                np.int64
                if np.abs(weights.astype(float)) @ max_abs_weights < 2**62
                else object
            ),
        )
        query[list_ids] = weights
        return np.unique(list_ids), query

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(self.bounds[list_id], self.bounds[list_id + 1])
        return self.rows[postings], self.weights[postings]

    def _probe(self, list_id: int, candidates: np.ndarray) -> np.ndarray:
        """Look up each candidate's weight in a posting list, or 0 if absent. A list of all rows is indexed directly."""
        rows, weights = self._postings(list_id)
        if len(rows) == len(self.ids):
            return weights[candidates]
        indices = np.searchsorted(rows, candidates).clip(max=len(rows) - 1)
        return weights[indices] * (rows[indices] == candidates)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        lengths = self.row_bounds[rows + 1] - self.row_bounds[rows]
        indices = expand_ranges(self.row_bounds[rows], lengths)
        prefix_sums = np.append(
            0, np.cumsum(query[self.row_lists[indices]] * self.row_weights[indices])
        )
        return np.diff(prefix_sums[lengths_to_offsets(lengths)])
