"""Byte-level BPE vocabulary loading and the byte-to-character mapping used to represent tokens."""

import base64
import json
import os
from itertools import count, pairwise
from pathlib import Path

import pyarrow as pa
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

# The ByteLevel pre-tokenizer's built-in split pattern: contractions, words, numbers, punctuation, whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_characters() -> str:
    """Build the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onward."""
    extra_code_points = count(256)
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        )
        for byte in range(256)
    )


BYTE_CHARACTERS = _byte_characters()
_CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}


def bytes_to_token(raw_bytes: bytes) -> str:
    """Encode raw bytes in the vocabulary's byte-level alphabet."""
    return raw_bytes.decode("latin-1").translate(BYTE_CHARACTERS)


def token_to_bytes(token: str) -> bytes:
    return token.translate(_CHARACTER_BYTES).encode("latin-1")


def load_tokenizer(
    filename: str, directory: str | None = None, pattern: str = WORD_PATTERN
) -> Tokenizer:
    """Load a byte-level tokenizer from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    A ``.json`` file uses the native tokenizers format. Any other file lists base64 tokens with their ranks,
    and its tokenizer encodes each match of ``pattern`` separately. Executors do not need the file.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix != ".json":
        lines = map(bytes.split, path.read_bytes().strip().splitlines())
        return tokenizer_from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if config["normalizer"] or (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{filename} is not a byte-level tokenizer that leaves its text unchanged"
        )
    return Tokenizer.from_str(tokenizer_json)


def tokenizer_from_ranks(
    ranks: dict[bytes, int], pattern: str = WORD_PATTERN
) -> Tokenizer:
    """Build a BPE tokenizer that always merges the adjacent pair whose concatenation has the lowest rank."""
    pairs = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (bytes_to_token(pair[0]), bytes_to_token(pair[1]))
        for pair in pairs
        if len(pair) == 2
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {bytes_to_token(token): rank for token, rank in ranks.items()},
            merges,
            ignore_merges=True,
        )
    )
    byte_level = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=pattern == WORD_PATTERN
    )
    splitter = pre_tokenizers.Split(Regex(pattern), "isolated")
    tokenizer.pre_tokenizer = (
        byte_level
        if pattern == WORD_PATTERN
        else pre_tokenizers.Sequence([splitter, byte_level])
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair that BPE merges into ``token``, or a list of another length if no merge produces it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def get_vocabulary_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of every token, indexed by token ID."""
    bytes_by_id = {
        token_id: token_to_bytes(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    bytes_by_id |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether pre-tokenization only splits on ``WORD_PATTERN`` and literal special tokens without spaces."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_plain_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    return (
        has_plain_added_tokens
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
