"""Encode the same texts with two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

In neither tokenizer can a token span a word and the following space. Texts are therefore split at those boundaries,
and each task calls the tokenizers only for words missing from its cache.
"""

import json
import re
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costloom.llm.batches import lengths_to_offsets, from_bytes, to_bytes
from costloom.llm.bpe import CODEPOINT_TO_BYTE
from costloom.llm.token_counts import (
    NO_LEADING_SPACE,
    SPACE_SIGN,
    validate_pre_tokenization,
)

# Approximate size at which a task clears its word cache, and the estimated overhead per entry, both in bytes.
_KNOWN_BYTES, _BYTES_PER_ENTRY = 96 << 20, 150

# Lookup table of the bytes that can end a UTF-8 whitespace character. The highest whitespace code point is U+3000.
_IS_WHITESPACE_FINAL_BYTE = np.isin(
    range(256),
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ],
)


class Tokens(NamedTuple):
    """One tokenizer's output: a ragged array of ``ids`` and each token's end byte offset in the concatenated texts."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class TokenizerPair:
    """A pair of tokenizers whose files are read on the driver. Tasks build the tokenizer objects lazily."""

    def __init__(self, byte_level_file: str, sentencepiece_file: str) -> None:
        self._files = (
            Path(byte_level_file).read_bytes(),
            Path(sentencepiece_file).read_bytes(),
        )
        config = json.loads(self._files[0])
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "the first tokenizer must split texts into byte-level words and leave them as they are"
            )
        if any(
            " " in token["content"] and not token["special"]
            for token in config["added_tokens"]
        ):
            raise ValueError("the first tokenizer has added tokens that may span words")
        validate_pre_tokenization(SentencePieceProcessor(model_proto=self._files[1]))
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def __getstate__(self) -> dict:
        """Serialize only the file contents, because a pickled tokenizer loses its special-token setting."""
        return {"_files": self._files, "_known": {}, "_known_bytes": 0}

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each text, prefixed with a space, with both tokenizers. Special tokens are treated as plain text.

        A text yields no tokens if it is empty or if either tokenizer's output does not round-trip to the same bytes.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_bytes(prefixed)
        boundaries = np.append(data == ord(" "), True)
        boundaries[1:] &= ~_IS_WHITESPACE_FINAL_BYTE[data]
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = from_bytes(data, boundaries).dictionary_encode()
        first_word_indices = np.searchsorted(boundaries, offsets)

        encodings = []
        is_valid_word = np.ones(len(words.dictionary), bool)
        for ids_by_word, token_bytes in zip(
            self._encode_words(words.dictionary), self.token_bytes
        ):
            pieces = pa.ListArray.from_arrays(
                ids_by_word.offsets, token_bytes.take(ids_by_word.values)
            )
            round_trips = pc.equal(
                pc.binary_join(pieces, b""), words.dictionary.cast(pa.binary())
            )
            is_valid_word &= round_trips.to_numpy(zero_copy_only=False)
            ids_by_occurrence = ids_by_word.take(words.indices)
            encodings.append(
                pa.ListArray.from_arrays(
                    ids_by_occurrence.offsets.take(first_word_indices),
                    ids_by_occurrence.values,
                )
            )
        is_valid_text = (
            np.diff(
                lengths_to_offsets(~is_valid_word[words.indices.to_numpy()])[
                    first_word_indices
                ]
            )
            == 0
        )

        def build_tokens(ids_by_text: pa.Array, token_bytes: pa.Array) -> Tokens:
            counts = ids_by_text.value_lengths().to_numpy()
            ids = ids_by_text.values.to_numpy()[np.repeat(is_valid_text, counts)]
            return Tokens(
                ids,
                lengths_to_offsets(counts * is_valid_text),
                np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids]),
            )

        return tuple(map(build_tokens, encodings, self.token_bytes))

    @cached_property
    def token_bytes(self) -> tuple[pa.Array, pa.Array]:
        """Lookup tables from token ID to bytes, one per tokenizer."""
        bpe_tokenizer, sp_tokenizer = self._libraries

        def entry_to_bytes(entry: str) -> bytes:
            is_byte_level = CODEPOINT_TO_BYTE.keys() >= set(map(ord, entry))
            return (
                entry.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                if is_byte_level
                else entry.encode()
            )

        def piece_to_bytes(piece: str) -> bytes:
            is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_SIGN, " ").encode()
            )

        entries = map(bpe_tokenizer.id_to_token, range(bpe_tokenizer.get_vocab_size()))
        pieces = sp_tokenizer.id_to_piece(list(range(sp_tokenizer.vocab_size())))
        return pa.array(map(entry_to_bytes, entries), pa.binary()), pa.array(
            map(piece_to_bytes, pieces), pa.binary()
        )

    @cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        bpe_tokenizer = Tokenizer.from_buffer(self._files[0])
        bpe_tokenizer.encode_special_tokens = True
        bpe_tokenizer.no_truncation()
        bpe_tokenizer.no_padding()
        return bpe_tokenizer, SentencePieceProcessor(
            model_proto=self._files[1] + NO_LEADING_SPACE
        )

    def _encode_words(self, words: pa.Array) -> list[pa.Array]:
        """Return each tokenizer's token IDs per word. The cache stores A's IDs, then the bitwise complements of B's."""
        bpe_tokenizer, sp_tokenizer = self._libraries
        if self._known_bytes > _KNOWN_BYTES:
            self._known, self._known_bytes = {}, 0
        strings = words.to_numpy(zero_copy_only=False).tolist()
        uncached = [word for word in strings if word not in self._known]
        for word, piece_ids in zip(
            uncached, sp_tokenizer.encode(uncached, num_threads=1) if uncached else ()
        ):
            combined_ids = bpe_tokenizer.encode(word, add_special_tokens=False).ids + [
                ~piece_id for piece_id in piece_ids
            ]
            self._known[word] = array("i", combined_ids).tobytes()
            self._known_bytes += _BYTES_PER_ENTRY + len(word) + 4 * len(combined_ids)
        packed = list(map(self._known.__getitem__, strings))
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = lengths_to_offsets(list(map(len, packed))) // 4
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(signed_ids >= 0)[offsets],
                signed_ids[signed_ids >= 0],
            )
            for signed_ids in (ids, ~ids)
        ]
