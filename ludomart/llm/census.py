"""Compute corpus-wide aggregates per hash and join them back to the texts without exploding to one row per hash.

Texts are hash-partitioned into blocks of bounded size. Each block pre-aggregates its hashes and shuffles
them, packed, to the buckets that own their hash ranges. Each bucket merges the partial aggregates and returns
the results in request order, and the block then uses them in a second pass over its texts. Frequent hashes
cause little skew, because a bucket receives each hash at most once per block.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.llm.arrays import to_binary_array, flatten_bytes, run_starts
from ludomart.llm.runtime import release_memory, ship_code
from ludomart.operators.joins import lookup_join
from ludomart.scratch import materialize

BLOCK_BYTES = 2**22
# A hash is identified by its bucket and its low-order bytes. Buckets grow in number rather than in size,
# so the collision rate stays at about one in a million regardless of corpus size.
_TAG_BYTES = 5
_MAX_BUCKETS = 2**24


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would skew a block. Only rows with a repeated ``doc_id`` are deduplicated."""
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    unique_df, duplicates_df = (
        lookup_join(texts, duplicate_ids, "doc_id", how=how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


@dataclass(frozen=True)
class HashAggregation:
    """A two-phase aggregation over the hashes of a corpus.

    ``describe`` returns a block's distinct hashes in ascending order, plus an array of partial aggregates
    for each field in ``notes``. ``combine`` receives the start index of each group of equal hashes, followed
    by the grouped partial aggregates from all blocks, and returns one result of dtype ``answer`` per group.
    """

    notes: Mapping[str, type]
    answer: type
    describe: Callable[[pa.Table], tuple[np.ndarray, ...]]
    combine: Callable[..., np.ndarray]

    def take(
        self,
        texts: DataFrame,
        finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Run the aggregation and apply ``finalize_fn`` to each block and the results for its hashes.

        ``texts`` must have distinct rows, with a ``text`` column and other columns that identify it.
        """
        ship_code(texts.sparkSession)
        (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + 8)).first()
        num_blocks = (total_bytes or 0) // block_bytes + 1
        num_buckets = min(num_blocks, _MAX_BUCKETS)
        block_id = F.pmod(F.xxhash64(*texts.columns), F.lit(num_blocks))
        blocks_df = texts.withColumn("block", block_id).repartition("block")

        def aggregate_block(block: pa.Table) -> pa.Table:
            release_memory()
            return self._packets(block, num_buckets)

        def merge_partials(partials: pa.Table) -> pa.Table:
            return self._answers(partials)

        def finalize_block(block: pa.Table, results: pa.Table) -> pa.Table:
            release_memory()
            return finalize_fn(
                block,
                flatten_bytes(results.sort_by("bucket")["answers"])[0].view(
                    self.answer
                ),
            )

        packed_ddl = ", ".join(f"{name} binary" for name in ("tags", *self.notes))
        partials_df = blocks_df.groupBy("block").applyInArrow(
            aggregate_block, f"sender long, bucket long, {packed_ddl}"
        )
        results_df = partials_df.groupBy("bucket").applyInArrow(
            merge_partials, "sender long, bucket long, answers binary"
        )
        return (
            blocks_df.groupBy("block")
            .cogroup(results_df.groupBy("sender"))
            .applyInArrow(finalize_block, schema)
        )

    def _packets(self, block: pa.Table, num_buckets: int) -> pa.Table:
        hashes, *partials = self.describe(block)
        bucket_ids = ((hashes >> 8 * _TAG_BYTES) * num_buckets // _MAX_BUCKETS).astype(
            np.int64
        )
        bucket_starts = run_starts(bucket_ids)
        offsets = np.append(bucket_starts, len(hashes))
        tags = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TAG_BYTES]
        packed = {
            name: to_binary_array(values.astype(dtype), offsets)
            for values, (name, dtype) in zip(partials, self.notes.items())
        }
        block_ids = pa.repeat(block["block"][0], len(bucket_starts))
        return pa.table(
            {
                "sender": block_ids,
                "bucket": bucket_ids[bucket_starts],
                "tags": to_binary_array(tags, offsets),
                **packed,
            }
        )

    def _answers(self, partials: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(partials["tags"])
        tags = (
            np.pad(data.reshape(-1, _TAG_BYTES), ((0, 0), (0, 8 - _TAG_BYTES)))
            .view("<u8")
            .ravel()
        )
        order = np.argsort(tags)
        group_starts = run_starts(tags[order])
        sorted_partials = (
            flatten_bytes(partials[name])[0].view(dtype)[order]
            for name, dtype in self.notes.items()
        )
        results = np.empty(len(tags), self.answer)
        results[order] = np.repeat(
            self.combine(group_starts, *sorted_partials),
            np.diff(group_starts, append=len(tags)),
        )
        return partials.select(["sender", "bucket"]).append_column(
            "answers", to_binary_array(results, offsets // _TAG_BYTES)
        )
