"""Count tokens without materializing them by running a compiled transducer over all text chunks in parallel."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludomart.llm.arrays import flatten_bytes
from ludomart.llm.columns import map_column_in_batches, utf8_bytes, sanitize_utf8
from ludomart.llm.transducer import END_SYMBOL, START_STATE, Transducer

CHUNK_BYTES = 256
# Number of preceding bytes used to predict a chunk's start state.
LOOKBACK_BYTES = 24
# A Python worker clears its compiled transitions once they exceed this limit, to bound memory usage.
MOST_TRANSITIONS = 1_000_000


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``, without a shuffle.

    Counts match the tokenizer exactly, excluding BOS and EOS tokens. A special token inside a text counts
    as one token. Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
    Null text is treated as empty, and invalid UTF-8 is counted as U+FFFD. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [count_batch_tokens(_get_cached_transducer(definition.value), texts)]

    passthrough_cols = ["doc_id", F.length(utf8_bytes()).cast("long").alias("n_bytes")]
    return map_column_in_batches(
        docs,
        passthrough_cols,
        sanitize_utf8(),
        count_batch,
        "n_tokens long",
        step_bytes=2**22,
    )


@lru_cache(maxsize=1)
def _get_cached_transducer(definition: str) -> Transducer:
    """Return the transducer for a tokenizer, cached per worker and reused across tasks."""
    return Transducer(definition)


def count_batch_tokens(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> np.ndarray:
    """Count tokens per text. Texts are concatenated and chunked evenly, so one long text parallelizes as well as many."""
    if transducer.transitions > MOST_TRANSITIONS:
        transducer.clear()
    content, offsets = flatten_bytes(texts)
    stream = np.insert(content, offsets[1:], END_SYMBOL)
    chunks = np.pad(
        stream, (0, -len(stream) % chunk_bytes), constant_values=END_SYMBOL
    ).reshape(-1, chunk_bytes)
    successors, emitted = _build_state_maps(transducer, chunks)
    entry_ids, prefix_sums = _prefix_scan(
        successors, emitted.sum(axis=1, dtype=np.int64), len(chunks)
    )
    end_chunks, end_offsets = np.divmod(
        offsets[1:] + np.arange(len(texts)), chunk_bytes
    )
    prefix_mask = np.arange(chunk_bytes) <= end_offsets[:, None]
    return np.diff(
        prefix_sums[end_chunks]
        + emitted[entry_ids[end_chunks]].sum(axis=1, dtype=np.int64, where=prefix_mask),
        prepend=0,
    )


def _run_transducer(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run all chunks in lockstep and return their end states and the number of tokens emitted at each byte."""
    emitted = np.empty(chunks.shape[::-1], np.uint16)
    for offset, column in enumerate(np.ascontiguousarray(chunks.T)):
        states, emitted[offset] = transducer.step(states, column)
    return states, emitted.T


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's map from start state to end state and emitted token counts.

    A map only has entries for possible start states: the predicted state and the end states of the
    previous chunk's entries. Entry ids start at 0 with the first chunk. For each entry, the result
    holds the id of its successor in the next chunk and the number of tokens emitted at each byte.
    """
    predicted_states, _ = _run_transducer(
        transducer,
        np.full(len(chunks) - 1, START_STATE, np.int32),
        chunks[:-1, -LOOKBACK_BYTES:],
    )
    entries = list(enumerate([START_STATE, *predicted_states.tolist()]))
    entry_to_id = {entry: entry_id for entry_id, entry in enumerate(entries)}
    successors, emitted = [], []
    while len(successors) < len(entries):
        chunk_indices, states = np.array(entries[len(successors) :], np.int32).T
        states, token_counts = _run_transducer(
            transducer, states, chunks[chunk_indices]
        )
        emitted.append(token_counts)
        for entry in zip(((chunk_indices + 1) % len(chunks)).tolist(), states.tolist()):
            successors.append(entry_to_id.setdefault(entry, len(entries)))
            if successors[-1] == len(entries):
                entries.append(entry)
    return np.array(successors), np.concatenate(emitted)


def _prefix_scan(
    successors: np.ndarray, token_counts: np.ndarray, num_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each chunk, the entry a sequential run would reach and the number of tokens emitted before it.

    Uses pointer doubling: each step composes all maps with their successors, doubling the chunks each spans.
    """
    entry_ids = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    while len(entry_ids) < num_chunks:
        entry_ids, prefix_sums = np.concatenate(
            (entry_ids, successors[entry_ids])
        ), np.concatenate((prefix_sums, prefix_sums + token_counts[entry_ids]))
        successors, token_counts = (
            successors[successors],
            token_counts + token_counts[successors],
        )
    return entry_ids[:num_chunks], prefix_sums[:num_chunks]
