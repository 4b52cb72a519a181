"""Tests for hash aggregation against a plain Python word count."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ludomart.llm.census import HashAggregation, deduplicate_texts
from ludomart.llm.words import split_words
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import get_executed_plan, to_records


def test_counts_are_exact_and_blocks_stay_small_with_duplicate_rows_and_skewed_id(
    spark,
):
    def count_word_hashes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(split_words(block["text"]).hashes(), return_counts=True)

    def build_counts_table(block: pa.Table, counts: np.ndarray) -> pa.Table:
        word_hashes = count_word_hashes(block)[0].view(np.int64)
        return pa.table(
            {
                "word": word_hashes,
                "count": counts,
                "block_rows": np.full(len(word_hashes), len(block)),
            }
        )

    rng = random.Random(23)
    rows = [(doc_id, generate_text(rng, 15)) for doc_id in (*range(300), *[7] * 300)]
    ids, texts = zip(*rows, *rows[:1] * 300)
    distinct_df = deduplicate_texts(
        make_documents_df(spark, texts, ids).select("doc_id", "text")
    )
    aggregation = HashAggregation(
        {"count": np.int64},
        np.int64,
        count_word_hashes,
        lambda starts, counts: np.add.reduceat(counts, starts),
    )
    counts_df = aggregation.take(
        distinct_df,
        build_counts_table,
        "word long, count long, block_rows long",
        block_bytes=2000,
    )

    expected = Counter(word for _, text in rows for word in text.split())
    hashes = split_words(pa.array(expected.keys(), pa.string())).hashes().view(np.int64)
    actual = to_records(counts_df)
    assert {(row["word"], row["count"]) for row in actual} == set(
        zip(hashes.tolist(), expected.values())
    )
    assert max(row["block_rows"] for row in actual) < 50
    assert "ReusedExchange" in get_executed_plan(counts_df)
