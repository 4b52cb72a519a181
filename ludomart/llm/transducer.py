"""A byte-level BPE tokenizer as a deterministic finite-state transducer from bytes to token counts.

The transducer composes four stages, each of which buffers a bounded suffix of its input:
special token matching, UTF-8 decoding, pre-tokenization, and BPE encoding. The last stage
emits each token as soon as no subsequent byte can change it.

The composed state space is too large to enumerate, so transitions are compiled lazily on first use.
"""

import json
import re
from bisect import bisect_right
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

from ludomart.llm.vocabulary import bytes_to_token, uses_standard_pretokenizer

# End-of-text sentinel that resets the transducer to the start state. This byte never occurs in UTF-8.
END_SYMBOL = 0xFF
START_STATE = 0

_BOUNDARY_MARKER = "\n"  # The byte-level alphabet has no newline, so it is safe as a pre-token delimiter.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_LETTER = "a"
_DIGIT = "1"
_MARK = "!"
_BLANK = "\t"


class _TransducerCascade:
    """The four stages. A state is (byte buffer, current run's character class, character buffer, pending BPE input)."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            config["normalizer"]
            or model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not uses_standard_pretokenizer(config)
        ):
            raise ValueError(
                "only plain byte-level BPE with the standard split pattern can be compiled"
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._tokens = [*sorted(model["vocab"]), "￿"]
        special_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            b"|".join([*map(re.escape, special_tokens), bytes([END_SYMBOL])])
        )
        self._special_starts = {
            token[:length]
            for token in special_tokens
            for length in range(1, len(token))
        }
        self._kinds = {}

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """Consume one byte and return the next state and the number of newly finalized tokens."""
        byte_buffer, run_class, char_buffer, pending = state
        byte_buffer = byte_buffer + bytes([byte])
        encoded = ""
        token_count = 0
        while byte_buffer and byte_buffer not in self._special_starts:
            if special_match := self._special.match(byte_buffer):
                encoded += self._flush(char_buffer)
                byte_buffer, run_class, char_buffer, token_count = (
                    byte_buffer[special_match.end() :],
                    "",
                    "",
                    token_count + (byte_buffer[0] != END_SYMBOL),
                )
                continue
            char_size = (
                1
                + (byte_buffer[0] >= 0xC0)
                + (byte_buffer[0] >= 0xE0)
                + (byte_buffer[0] >= 0xF0)
            )
            if len(byte_buffer) < char_size:
                break
            run_class, char_buffer, output = self._split(
                run_class,
                char_buffer,
                byte_buffer[:char_size].decode(errors="replace")[0],
            )
            byte_buffer = byte_buffer[char_size:]
            encoded = encoded + output
        if encoded:
            *pre_tokens, pending = (pending + encoded).split(_BOUNDARY_MARKER)
            finalized = self._certain_tokens(pending)
            token_count += len(finalized) + sum(
                len(self._model.tokenize(piece)) for piece in pre_tokens if piece
            )
            pending = pending[sum(map(len, finalized)) :]
        return (byte_buffer, run_class, char_buffer, pending), token_count

    def _split(
        self, run_class: str, char_buffer: str, character: str
    ) -> tuple[str, str, str]:
        """Pre-tokenize one character, buffering a run's last whitespace character or a possible contraction."""
        char_class = self._kind(character)
        if char_buffer.startswith("'"):
            if char_buffer + character in _CONTRACTIONS:
                return "", "", char_buffer + character + _BOUNDARY_MARKER
            if any(
                contraction.startswith(char_buffer + character)
                for contraction in _CONTRACTIONS
            ):
                return run_class, char_buffer + character, ""
            flushed = (
                "'" + _BOUNDARY_MARKER + char_buffer[1:] if char_buffer[1:] else "'"
            )
            run_class, char_buffer, output = self._split(
                _LETTER if char_buffer[1:] else _MARK, "", character
            )
            return run_class, char_buffer, flushed + output
        if char_buffer and char_class == _BLANK:
            return run_class, character, bytes_to_token(char_buffer.encode())
        if char_buffer == " ":
            return (
                char_class,
                "",
                _BOUNDARY_MARKER + bytes_to_token((char_buffer + character).encode()),
            )
        if char_buffer:
            whitespace_token = _BOUNDARY_MARKER + bytes_to_token(char_buffer.encode())
            run_class, char_buffer, output = self._split("", "", character)
            return run_class, char_buffer, whitespace_token + output
        if char_class == run_class:
            return run_class, "", bytes_to_token(character.encode())
        if char_class == _BLANK or character == "'":
            return "", character, _BOUNDARY_MARKER
        return char_class, "", _BOUNDARY_MARKER + bytes_to_token(character.encode())

    @staticmethod
    def _flush(char_buffer: str) -> str:
        """Return the pre-tokenizer output for the characters still buffered at the end of a text."""
        return (
            bytes_to_token(char_buffer.encode()).replace("'", "'" + _BOUNDARY_MARKER)
            + _BOUNDARY_MARKER
        )

    def _kind(self, character: str) -> str:
        """Classify a character using the library's pre-tokenizer to avoid Unicode version mismatches."""
        if character not in self._kinds:
            char_classes = (_LETTER, _DIGIT, _MARK)
            matches = (
                char_class
                for char_class in char_classes
                if len(self._splitter.pre_tokenize_str(char_class + character)) == 1
            )
            self._kinds[character] = next(matches, _BLANK)
        return self._kinds[character]

    def _certain_tokens(self, pending: str) -> list[str]:
        """Return the leading tokens shared by every continuation of an incomplete pre-token.

        Every continuation has a token boundary either at the end of ``pending`` or where the remaining suffix
        is a prefix of a longer token. BPE encodes the text before a boundary as it would in isolation.
        """
        candidates = []
        for offset in range(len(pending) + 1):
            suffix = pending[offset:]
            if self._tokens[bisect_right(self._tokens, suffix)].startswith(suffix):
                candidates.append(
                    [token.value for token in self._model.tokenize(pending[:offset])]
                    if offset
                    else []
                )
                if not offset or candidates[0][0] != candidates[-1][0]:
                    return []
        return commonprefix(candidates)


class Transducer:
    """Caches compiled transitions in an open-addressing hash table for vectorized lookups across many inputs."""

    def __init__(self, tokenizer_json: str):
        self._cascade = _TransducerCascade(tokenizer_json)
        self.clear()

    def clear(self) -> None:
        """Clear the compiled transitions, invalidating every state ID except ``START_STATE``."""
        self._states = [(b"", "", "", "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self.transitions = 0
        # Columns: packed (state, byte) key or -1 if empty, next state, emitted token count.
        self._table = np.full((2**12, 3), -1, np.int32)

    def step(
        self, states: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, byte) pair."""
        keys = states << 8 | input_bytes
        entries = self._table.take(self._slots(keys), axis=0)
        if (is_missing := entries[:, 0] < 0).any():
            self._compile(np.unique(keys[is_missing]))
            entries[is_missing] = self._table[self._slots(keys[is_missing])]
        return entries[:, 1], entries[:, 2]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        mask = len(self._table) - 1
        stored_keys = self._table[:, 0]
        slots = keys * np.int64(0x2545F4914F6CDD1D) >> 36 & mask
        probed_keys = stored_keys[slots]
        collisions = np.flatnonzero((probed_keys != keys) & (probed_keys >= 0))
        while len(collisions):
            slots[collisions] = slots[collisions] + 1 & mask
            probed_keys = stored_keys[slots[collisions]]
            collisions = collisions[
                (probed_keys != keys[collisions]) & (probed_keys >= 0)
            ]
        return slots

    def _compile(self, keys: np.ndarray) -> None:
        compiled = []
        for key in keys.tolist():
            state, token_count = self._cascade.step(self._states[key >> 8], key & 0xFF)
            if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
                self._states
            ):
                self._states.append(state)
            compiled.append((key, state_id, token_count))
        entries = np.array(compiled, np.int32)
        self.transitions += len(entries)
        if 2 * self.transitions > len(self._table):
            entries = np.concatenate((self._table[self._table[:, 0] >= 0], entries))
            self._table = np.full((2 << self.transitions.bit_length(), 3), -1, np.int32)
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0]), return_index=True
            )
            self._table[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)
