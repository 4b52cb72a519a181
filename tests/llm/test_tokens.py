"""Tests for encoding, decoding and token counting against the reference tokenizer libraries."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from ludomart.llm import token_counts as counting
from ludomart.llm.bpe import Codec, decode, encode
from ludomart.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    document_token_counts,
    token_round_trip,
)
from ludomart.llm.token_counts import count_tokens, count_batch_tokens
from ludomart.llm.transducer import Transducer
from ludomart.llm.vocabulary import (
    BYTE_CHARACTERS,
    WORD_PATTERN,
    tokenizer_from_ranks,
    load_tokenizer,
    bytes_to_token,
    token_to_bytes,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import data_folder, to_records, to_sorted_tuples

TEXT_FRAGMENTS = [
    *"'stremvld a1.!\n\t<|>é日🙂  \r",
    "  ",
    "the",
    "ing",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "=" * 9,
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]
    return [*random_texts, *(text or "" for text in EDGE_CASE_TEXTS)]


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoder(ranks, pattern=WORD_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_byte_mapping_round_trips():
    assert len(set(BYTE_CHARACTERS)) == 256
    assert bytes_to_token(b" a\n") == "ĠaĊ"
    assert token_to_bytes(bytes_to_token(bytes(range(256)))) == bytes(range(256))


def test_per_word_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr("ludomart.llm.bpe.REMEMBERED_WORDS", 100)
    codec = Codec(tokenizer.to_str())
    texts = generate_edge_case_texts(6000)
    for batch in (texts[:3000], texts[3000:], [], [""]):
        assert codec.encode(
            pa.array(batch, pa.string())
        ).to_pylist() == reference_token_ids(tokenizer, batch)


@pytest.mark.parametrize(
    "pattern", [WORD_PATTERN, r"\p{L}+ ?|\p{N}{1,3}|[^\p{L}\p{N}]"]
)
def test_tokenizer_from_ranks_matches_tiktoken(ranks, pattern):
    texts = generate_edge_case_texts(3000)
    codec = Codec(tokenizer_from_ranks(ranks, pattern).to_str())
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks, pattern), texts)
    )


def test_offsets_match_reference_and_text_round_trips(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    encoded_df = encode(make_documents_df(spark, texts, ids), tokenizer, offsets=True)
    rows = to_records(decode(encoded_df.withColumn("copy.of", F.col("ids")), tokenizer))
    assert [row["doc_id"] for row in rows] == ids
    for row, text in zip(rows, (text or "" for text in texts)):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert (row["copy.of"], list(zip(row["starts"], row["ends"]))) == (
            expected.ids,
            expected.offsets,
        )
        assert (row["text"], row["bytes"]) == (text, text.encode())


def test_decode_handles_partial_characters_and_unknown_ids(spark, tokenizer):
    emoji_ids, (word_id,) = reference_token_ids(tokenizer, ["🙂", " the"])
    assert len(emoji_ids) == 2
    input_df = spark.createDataFrame(
        [(emoji_ids[:1],), (emoji_ids,), (None,), ([-1, word_id, None, 10**6],)],
        "ids array<int>",
    )
    partial_row, complete_row, null_row, unknown_ids_row = to_records(
        decode(input_df, tokenizer)
    )
    assert "🙂".encode().startswith(partial_row["bytes"]) and partial_row["text"] == "�"
    assert (complete_row["text"], null_row["bytes"], unknown_ids_row["text"]) == (
        "🙂",
        b"",
        " the",
    )


@pytest.mark.parametrize("chunk_bytes", [7, 256])
def test_transducer_counts_match_reference(tokenizer, chunk_bytes):
    texts = generate_edge_case_texts(3000)
    counts = count_batch_tokens(
        Transducer(tokenizer.to_str()), pa.array(texts), chunk_bytes
    )
    assert counts.tolist() == list(map(len, reference_token_ids(tokenizer, texts)))


def test_counting_handles_multi_chunk_words_and_full_transition_table(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(counting, "MOST_TRANSITIONS", 100)
    rng = random.Random(2)
    transducer = Transducer(tokenizer.to_str())
    words = [
        token_to_bytes(token).decode()
        for token in sorted(tokenizer.get_vocab())
        if token.isascii() and token.isalpha()
    ]
    for texts in (
        ["".join(rng.choices(words, k=2000)), "x" + "-" * 9999],
        ["ab" * 5000, "0" * 10_001],
    ):
        assert count_batch_tokens(transducer, pa.array(texts)).tolist() == list(
            map(len, reference_token_ids(tokenizer, texts))
        )


def test_count_tokens_handles_edge_case_rows(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    expected = zip(
        ids,
        (len((text or "").encode()) for text in texts),
        map(len, reference_token_ids(tokenizer, texts)),
    )
    assert count_tokens(
        make_documents_df(spark, texts, ids), tokenizer
    ).collect() == list(expected)


def test_handles_invalid_utf8_and_empty_input(spark, tokenizer):
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    (expected,) = reference_token_ids(tokenizer, ["a�b"])
    assert encode(invalid_df, tokenizer).collect() == [(1, expected)]
    assert count_tokens(invalid_df, tokenizer).collect() == [(1, 3, len(expected))]
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(empty_df, tokenizer).isEmpty()
        and decode(encode(empty_df, tokenizer), tokenizer).isEmpty()
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a byte-level"):
        load_tokenizer("word_bpe_49k.json")


def test_queries_match_reference_on_sample_data(spark, tokenizer, ranks):
    folder = data_folder("sf0.001")
    encoder = make_tiktoken_encoder(ranks)
    expected_counts, expected_digests = [], []
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        text_bytes, ids, count = (
            row["text"].encode(),
            encoder(row["text"]),
            len(tokenizer.encode(row["text"]).ids),
        )
        expected_counts.append((row["doc_id"], len(text_bytes), count, count > 512))
        hashes = (
            sha256(payload).hexdigest()
            for payload in (",".join(map(str, ids)).encode(), text_bytes)
        )
        expected_digests.append((row["doc_id"], len(ids), *hashes, len(row["text"])))
    assert sorted(to_sorted_tuples(document_token_counts(spark, folder))) == sorted(
        expected_counts
    )
    assert sorted(to_sorted_tuples(token_round_trip(spark, folder))) == sorted(
        expected_digests
    )
