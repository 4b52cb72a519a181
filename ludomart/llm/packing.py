"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludomart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    expand_ranges,
)
from ludomart.llm.bpe import BATCH_BYTES, codec_of
from ludomart.llm.columns import map_column_in_batches, columns_except, sanitize_utf8
from ludomart.llm.ordering import with_prefix_sum
from ludomart.llm.patterns import PackingPlan, plan_sequences
from ludomart.llm.runtime import workspace
from ludomart.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: Tokenizer, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk can be shorter. Each chunk has a ``doc_id``, an index (``piece``), its
    ``start`` within the document, its ``length``, and its token ``ids`` as little-endian 32-bit integers.
    A null or empty text yields one chunk containing only the EOS token. Every row is chunked, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(codec_of(broadcast_tokenizer.value).encode(texts))
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = (
            np.repeat(doc_lengths - capacity * (chunk_counts - 1), chunk_counts)
            + capacity * chunk_idx
        )
        length = np.minimum(end, capacity)
        serialized_ids = to_binary_array(
            np.insert(ids, offsets[1:], eos_token_id).astype("<u4"),
            lengths_to_offsets(length),
        )
        fields = {
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": serialized_ids,
        }
        return [
            to_list_array(
                pa.record_batch(fields).to_struct_array(),
                lengths_to_offsets(chunk_counts),
            )
        ]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    return map_column_in_batches(
        docs, ["doc_id"], sanitize_utf8(), chunk_batch, schema, BATCH_BYTES
    ).select("doc_id", F.inline("pieces"))


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    The packing patterns depend only on the histogram of ``length``, which must be between 1 and ``capacity``.
    Chunks are ranked by ``length``, ``doc_id`` and ``piece``, and each rank maps to a slot in the plan,
    so even the most frequent length is spread across all tasks. Ties on all three columns are broken
    arbitrarily.
    """
    spark = chunks.sparkSession
    passthrough = F.struct(*columns_except(chunks, "sequence_id", "offset")).alias(
        "given"
    )
    with workspace(spark) as persist_result:
        staged = materialize(chunks.select("length", "doc_id", "piece", passthrough))
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        length_counts = dict(staged.groupBy(valid_length).count().collect())
        if None in length_counts:
            raise ValueError(
                f"{length_counts[None]} pieces have no length from 1 to {capacity}"
            )
        slots = _slots(
            plan_sequences(
                np.array(
                    [length_counts.get(length, 0) for length in range(capacity + 1)]
                )
            )
        )
        ranked, _ = with_prefix_sum(staged, ["length", "doc_id", "piece"], F.lit(1))
        # Safe to broadcast: the plan has only a few patterns per length, regardless of corpus size.
        assigned = (
            ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
            .withColumn("nth", F.col("before") - F.col("first_piece"))
            .filter("nth >= 0 AND nth < pieces")
        )
        sequence_id = F.expr("first_sequence + nth DIV run")
        offset = F.expr("first_offset + nth % run * length")
        return persist_result(
            assigned.select(
                "given.*", sequence_id.alias("sequence_id"), offset.alias("offset")
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its ``pieces`` for attention masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _slots(plan: PackingPlan) -> pa.Table:
    """Return one row per ``run`` of equal lengths in a pattern, with the range of chunk ranks assigned to it."""
    rows, first_sequence = [], 0
    for pattern, count in sorted(plan.items()):
        offset = 0
        for length, run_size in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, first_sequence, offset, run_size, run_size * count))
            offset += run_size * length
        first_sequence += count
    names = ("length", "first_sequence", "first_offset", "run", "pieces")
    columns = dict(
        zip(names, np.array(sorted(rows), np.int64).reshape(-1, len(names)).T)
    )
    return pa.table(
        columns | {"first_piece": lengths_to_offsets(columns["pieces"])[:-1]}
    )
