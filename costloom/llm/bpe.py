"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Tasks normalise and pre-tokenize a batch of texts, merge each distinct word once (see ``bpe_merges``) and gather the
token ids. The results match the ``tokenizers`` library without added special tokens, truncation or padding.
No shuffle is needed. The file is read on the driver and broadcast to the executors.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, normalizers, pre_tokenizers

from costloom.llm.batches import lengths_to_offsets, chunked_udf, to_bytes
from costloom.llm.bpe_merges import Merges, merge_words
from costloom.llm.frames import sanitize_text
from costloom.sources.scratch import broadcast

# The regex that the ByteLevel pre-tokenizer uses to split text into words.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in byte-level tokens. The others map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES}
CODEPOINT_TO_BYTE.update(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

_NON_LATIN_PATTERN = re.compile("[^\x00-\u017f]")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize the full ``text`` column into ``token_ids``.

    Null or empty text yields an empty array. Special token strings in the text are encoded as those tokens. Rows are
    encoded independently, regardless of length or duplicates, and empty input yields empty output. An existing
    ``token_ids`` column is replaced; all other columns are preserved.
    """
    return docs.withColumn(
        "token_ids",
        _make_codec_udf(docs, tokenizer_file, Codec.encode, "array<int>")(
            sanitize_text()
        ),
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    If the file defines no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null array
    yields an empty string. Rows are decoded independently, regardless of length or duplicates, and empty input yields
    empty output. An existing ``decoded`` column is replaced; all other columns are preserved.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return df.withColumn(
        "decoded", _make_codec_udf(df, tokenizer_file, Codec.decode, "string")(ids)
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF pass."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    result = _make_codec_udf(
        docs, tokenizer_file, encode_and_decode, "struct<ids: array<int>, text: string>"
    )(sanitize_text())
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["text"]})


def _make_codec_udf(
    df: DataFrame,
    tokenizer_file: str,
    func: Callable[["Codec", pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    codec_fields = broadcast(df.sparkSession, tuple(load_codec(tokenizer_file)))
    return chunked_udf(
        lambda values: func(Codec(*codec_fields.value), values), return_type
    )


class Codec(NamedTuple):
    """The tokenizer state that executors need to encode and decode."""

    normal_forms: list[dict[str, Any]]
    word_pattern: "regex.Pattern"
    special_ids: dict[str, int]
    special_pattern: re.Pattern
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: pd.Index
    made: np.ndarray
    spellings: pa.Array
    separator: bytes

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = pa.array(
            map(self._words, texts.to_pylist()),
            pa.list_(pa.large_string()),
            size=len(texts),
        )
        dict_encoded = words.values.dictionary_encode()
        data, offsets = to_bytes(dict_encoded.dictionary)
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]

        # The word pattern never yields a special token string (see load_codec), so every match is a real special token.
        special_indices = pc.index_in(
            dict_encoded.dictionary, pa.array(list(self.special_ids), pa.large_string())
        )
        keep_mask = np.ones(len(symbols), bool)
        for word_idx in pc.indices_nonzero(special_indices.is_valid()).to_pylist():
            symbols[offsets[word_idx]] = self.special_ids[
                dict_encoded.dictionary[word_idx].as_py()
            ]
            keep_mask[offsets[word_idx] + 1 : offsets[word_idx + 1]] = False

        ids, offsets = merge_words(
            symbols[keep_mask],
            lengths_to_offsets(keep_mask)[offsets],
            Merges(self.pairs, self.made),
        )
        ids_by_word = pa.ListArray.from_arrays(offsets, ids).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        offsets = lengths_to_offsets(in_vocabulary)[
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ]
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(flat_ids[in_vocabulary])
            ),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for i, segment in enumerate(self.special_pattern.split(text)):
            if i % 2:
                words.append(segment)
            elif segment.isascii() or all(
                map(_is_unicode_stable, set(_NON_LATIN_PATTERN.findall(segment)))
            ):
                words += self.word_pattern.findall(
                    _normalize_unicode(segment, self.normal_forms)
                )
            else:
                words += _pre_tokenize_with_library(
                    segment, self.normal_forms, self.word_pattern.pattern
                )
        return words


def _is_unicode_stable(character: str) -> bool:
    """Return whether the character behaves the same in all Unicode versions used by Python and ``tokenizers``."""
    old_category = unicodedata.ucd_3_2_0.category(character)
    current_category = unicodedata.category(character)
    return old_category == current_category != "Cn" or (
        old_category,
        current_category,
    ) == ("Cn", "So")


def _normalize_unicode(text: str, normalizer_steps: list[dict[str, Any]]) -> str:
    for step in normalizer_steps:
        if step["type"] == "Lowercase":
            # The library lowercases each character independently, so a capital sigma never becomes a final sigma.
            text = text.replace("\u03a3", "\u03c3").lower()
        elif step["type"] == "Replace":
            text = step["content"].join(regex.split(step["pattern"]["Regex"], text))
        else:
            text = unicodedata.normalize(step["type"], text)
    return text


def _pre_tokenize_with_library(
    text: str, normalizer_steps: list[dict[str, Any]], pattern: str
) -> list[str]:
    """Normalise and split text with the library's own Unicode tables, which is several times slower."""
    for step in normalizer_steps:
        args = (
            (Regex(step["pattern"]["Regex"]), step["content"])
            if step["type"] == "Replace"
            else ()
        )
        text = getattr(normalizers, step["type"])(*args).normalize_str(text)
    return [
        word
        for word, _ in pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(text)
    ]


def load_codec(tokenizer_file: str) -> Codec:
    """Load a tokenizer file, rejecting settings that would make the results differ from the library's."""
    config = json.loads(Path(tokenizer_file).read_bytes())
    model = config["model"]
    added_tokens = config["added_tokens"]
    vocabulary = model["vocab"]
    decoder = config["decoder"]
    normalizer_steps = list(_flatten_steps(config["normalizer"], "normalizers"))
    word_pattern = regex.compile(
        _get_word_pattern(
            list(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
        )
    )
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(map(word_pattern.fullmatch, special_ids))
        or not all(
            step["type"] in ("NFC", "NFD", "Lowercase")
            or "Regex" in step.get("pattern", ())
            for step in normalizer_steps
        )
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")

    byte_chars = [
        chr(codepoint)
        for codepoint in sorted(CODEPOINT_TO_BYTE, key=CODEPOINT_TO_BYTE.get)
    ]
    id_to_bytes = {
        token_id: (
            token.translate(CODEPOINT_TO_BYTE).encode("latin-1")
            if decoder
            else token.encode()
        )
        for token, token_id in vocabulary.items()
    } | {token_id: token.encode() for token, token_id in special_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    specials_longest_first = sorted(special_ids, key=len, reverse=True)
    return Codec(
        normal_forms=normalizer_steps,
        word_pattern=word_pattern,
        special_ids=special_ids,
        special_pattern=re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        ),
        byte_ids=np.array([vocabulary[char] for char in byte_chars], np.int32),
        last_byte_ids=np.array(
            [
                vocabulary[char + (model["end_of_word_suffix"] or "")]
                for char in byte_chars
            ],
            np.int32,
        ),
        pairs=pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        ),
        made=np.array([vocabulary[left + right] for left, right in merges], np.int32),
        spellings=pa.array(
            [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))]
        ),
        separator=b"" if decoder else b" ",
    )


def _flatten_steps(
    step: dict[str, Any] | None, children_key: str
) -> Iterator[dict[str, Any]]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _get_word_pattern(steps: list[dict[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "the tokenizer must split words by one pattern and then map their bytes"
    )
