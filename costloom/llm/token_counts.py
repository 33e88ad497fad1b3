"""Exact token counts for a SentencePiece BPE model, with a fast path for single-token words.

Two properties are established from the vocabulary before the job starts. First, no token has a space after a
non-space character, so merges never cross the start of a word and texts can be split there into pre-tokens. Second,
some (but not all) vocabulary strings encode to exactly one token on their own. Tasks count those pre-tokens directly
and run BPE merges only on the rest, once per distinct pre-token in a batch.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from costloom.llm.batches import from_bytes, chunked_udf, row_sums, to_bytes
from costloom.llm.frames import sanitize_text
from costloom.sources.scratch import broadcast

# SentencePiece's space marker. Literal occurrences in a text are also treated as spaces.
SPACE_SIGN = "\u2581"

# The protobuf message `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that field.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in ``text``, excluding BOS and EOS tokens.

    ``model_file`` is read on the driver and broadcast to the executors. Null or empty texts have 0 tokens, and
    strings such as ``<s>`` are treated as plain text. Rows are counted independently, without truncation or
    deduplication. Empty input yields empty output. An existing ``n_tokens`` column is replaced; all other columns are
    preserved.
    """
    model_proto = Path(model_file).read_bytes()
    validate_pre_tokenization(SentencePieceProcessor(model_proto=model_proto))
    tokenizer = SentencePieceProcessor(model_proto=model_proto + NO_LEADING_SPACE)
    broadcast_state = broadcast(
        docs.sparkSession,
        (tokenizer, pa.array(find_single_token_strings(tokenizer), pa.large_string())),
    )
    count_udf = chunked_udf(
        lambda texts: _count_batch_tokens(texts, *broadcast_state.value), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text()))


def find_single_token_strings(tokenizer: SentencePieceProcessor) -> list[str]:
    """Return the vocabulary strings that encode to a single token on their own. Not every vocabulary string does."""
    strings = _vocabulary(tokenizer)
    return [
        string
        for string, ids in zip(strings, tokenizer.encode(strings, num_threads=1))
        if len(ids) == 1
    ]


def _vocabulary(model: SentencePieceProcessor) -> list[str]:
    return [
        piece.replace(SPACE_SIGN, " ")
        for piece in model.id_to_piece(list(range(model.vocab_size())))
    ]


def validate_pre_tokenization(model: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if the model's token counts per pre-token would not sum to the count for the full text."""
    if any(" " in string.lstrip(" ") for string in _vocabulary(model)):
        raise ValueError("the model has tokens that span words")
    probe = "\tA  \ufb01 e\u0301\n "
    if model.normalize(probe).replace(SPACE_SIGN, " ") != f" {probe}":
        raise ValueError(
            "the model must put a space before a text and otherwise leave it as it is"
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of words with their leading spaces, including the model's dummy prefix."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_SIGN, " "), 0, 0, " "
    )
    data, offsets = to_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = data == ord(" ")
    is_boundary = np.append(is_space, True)
    is_boundary[1:-1] &= ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _count_batch_tokens(
    texts: pa.Array, tokenizer: SentencePieceProcessor, single_token_strings: pa.Array
) -> pa.Array:
    pre_tokens, offsets = _pre_tokenize(texts)
    encoded = pre_tokens.dictionary_encode()
    counts = np.ones(len(encoded.dictionary), np.int64)
    unmatched_indices = np.flatnonzero(
        ~pc.is_in(encoded.dictionary, single_token_strings).to_numpy(
            zero_copy_only=False
        )
    )
    if len(unmatched_indices):
        strings = (
            encoded.dictionary.take(unmatched_indices)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        counts[unmatched_indices] = list(
            map(len, tokenizer.encode(strings, num_threads=1))
        )
    return pa.array(row_sums(counts[encoded.indices.to_numpy()], offsets))
