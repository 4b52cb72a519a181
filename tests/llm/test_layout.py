"""Tests for sequence packing and sharding."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludomart.llm.packing import tokenize_and_chunk, pack_chunks, assemble_sequences
from ludomart.llm.patterns import (
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from ludomart.llm.queries import document_shards, packed_documents
from ludomart.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import data_folder, to_records, to_sorted_tuples


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, struct.pack(
                f"<{end - start}I", *token_ids[start:end]
            )


def check_sequence_lengths(packed_rows: list[dict], capacity: int) -> dict[int, int]:
    """Assert that each sequence's chunks are contiguous and fit in ``capacity``, and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_enumerates_all_exact_fit_patterns_of_two_or_three_lengths():
    expected = {
        p[::-1]
        for p in combinations_with_replacement(range(11), 3)
        if sum(p) == 11 and 4 not in p
    }
    assert (
        set(map(tuple, enumerate_full_patterns(np.arange(12) != 4).tolist()))
        == expected
    )


def test_fit_repeat_counts_recovers_histogram_generated_from_patterns():
    patterns = enumerate_full_patterns(np.ones(33, bool))
    sampled_patterns = patterns[
        np.random.default_rng(12).integers(len(patterns), size=5000)
    ]
    histogram = np.bincount(sampled_patterns.ravel(), minlength=33)
    repeat_counts = fit_repeat_counts(patterns, histogram)
    assert repeat_counts.min() >= 0
    assert np.bincount(patterns.ravel(), np.repeat(repeat_counts, 3), 33)[
        1:
    ] == pytest.approx(histogram[1:], abs=0.05)


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    # Best-fit packing would group 4 + 4 and 3 + 3 + 3, requiring 1167 sequences.
    assert plan_sequences(np.bincount([4] * 1000 + [3] * 2000, minlength=11)) == {
        (4, 3, 3): 1000
    }


@pytest.mark.parametrize(
    ("capacity", "scale"), [(1, 5), (7, 3), (100, 10**11), (2500, 4)]
)
def test_plan_packs_every_chunk_once_with_little_padding(capacity, scale):
    histogram = (
        np.random.default_rng(13).random(capacity + 1)
        * scale
        * np.linspace(2, 1, capacity + 1)
    ).astype(int)
    plan = plan_sequences(histogram)
    packed_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= capacity
        for length in pattern:
            packed_counts[length] += count
    assert [packed_counts[length] for length in range(1, capacity + 1)] == histogram[
        1:
    ].tolist()
    assert plan.total() <= 1.02 * (histogram @ np.arange(capacity + 1)) / capacity + 2


def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (62, 63, 64, 127)),
        *(generate_text(rng, n % 30) for n in range(150)),
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    ids, texts = zip(*rows)
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, texts, ids), tokenizer, 2, 64
        ).withColumn("offset", F.lit("")),
        64,
    )
    packed_rows = to_records(packed_df)
    chunks = [tuple(row.values())[:5] for row in packed_rows]
    assert sorted(chunks, key=str) == sorted(
        expected_pieces(tokenizer, rows, 64), key=str
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    }
    assert {
        sequence_id: len(token_bytes) // 4
        for sequence_id, token_bytes in sequences.items()
    } == check_sequence_lengths(packed_rows, 64)
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in packed_rows
    )


def test_pack_chunks_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_chunks(
            spark.sql(
                "VALUES (1, 0, 9), (2, 0, NULL), (3, 0, 8) AS pieces(doc_id, piece, length)"
            ),
            8,
        )


def test_packing_query_on_sample_data(spark, tokenizer):
    data_dir = data_folder("sf0.001")
    rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    packed_rows = to_records(packed_documents(spark, data_dir))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(tokenizer, rows, 1024)
    ]
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == sorted(expected)
    sequence_lengths = check_sequence_lengths(packed_rows, 1024)
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 1024


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices((2**bits,) * axes).reshape(axes, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filters_on_any_dimension_skip_most_shards(spark, tmp_path):
    columns = (
        "id AS doc_id",
        "exp(id % 32) AS score",
        "date_from_unix_date(id DIV 32) AS day",
    )
    grid_df = spark.range(1024).selectExpr(*columns)
    write_shards(assign_shards(grid_df, ["score", "day"], 16), str(tmp_path / "shards"))
    shard_stats = to_records(
        shard_bounds(spark.read.parquet(str(tmp_path / "shards")), ["score", "day"])
    )
    assert [stats["n_rows"] for stats in shard_stats] == [64] * 16
    for name in ("score", "day"):
        assert all(
            sum(
                s[name]["min"] <= stats[name]["min"] <= s[name]["max"]
                for s in shard_stats
            )
            == 4
            for stats in shard_stats
        )


@pytest.mark.parametrize("count", [0, 3, 1000])
def test_shards_are_balanced_despite_skew_nulls_and_duplicates(spark, count):
    docs_df = make_documents_df(
        spark, [""] * count, [n // 2 or None for n in range(count)]
    ).withColumns(
        {
            "source": F.expr(
                "CASE doc_id % 5 WHEN 0 THEN NULL WHEN 1 THEN concat('é', doc_id) ELSE 'hot' END"
            ),
            "score": F.expr("if(doc_id % 7 = 0, double('nan'), doc_id % 3)"),
            "unknown": F.lit(None).cast("long"),
        }
    )
    rows = to_records(assign_shards(docs_df, ["source", "score", "unknown"], 7))
    sizes = [sum(row["shard"] == shard for row in rows) for shard in range(7)]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1
    rows.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [row["slot"] for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert rows == sorted(
        rows, key=lambda row: (row["curve_index"], row["doc_id"] or 0)
    )
    assert all(row["before"] == row["given"] == row["a.b"] == "clash" for row in rows)


def test_sharding_query_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    texts = dict(
        to_sorted_tuples(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )
    shards_df = document_shards(spark, data_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert sorted(
        to_sorted_tuples(shards_df.drop("shard", "slot", "curve_index"))
    ) == sorted(expected)
    assert {
        count for _, count in to_sorted_tuples(shards_df.groupBy("shard").count())
    } == {len(texts) // 16, len(texts) // 16 + 1}


def test_packing_handles_empty_input(spark, tokenizer):
    assert assemble_sequences(
        pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), tokenizer, 2))
    ).isEmpty()
