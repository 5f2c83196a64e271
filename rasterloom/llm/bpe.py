"""Byte-level BPE encoding and decoding of DataFrames. Neither requires a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rasterloom.llm.arrays import RaggedArray
from rasterloom.llm.batches import Columns, replace_column
from rasterloom.llm.pair_merging import encoder_for
from rasterloom.llm.vocabulary import Vocabulary

CHUNK_BYTES = 1 << 20

_CHUNK_TOKENS = 1 << 18


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their starting byte ``offsets``.

    Other columns pass through unless they have one of those two names. Null or empty text produces
    no tokens. Special token strings are encoded as ordinary text. Rows are encoded independently,
    so duplicates are preserved. Text is never truncated, and empty input gives an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(column: pa.Array) -> Columns:
        texts = RaggedArray.from_bytes(column)
        ids = encoder_for(broadcast_vocab.value).encode(texts)
        lengths = broadcast_vocab.value.tokens.lengths[ids.values]
        starts = (
            np.cumsum(lengths) - lengths - np.repeat(texts.offsets[:-1], ids.lengths)
        )
        return (
            ids.to_lists(),
            RaggedArray(starts.astype(np.int32), ids.offsets).to_lists(),
        )

    return replace_column(
        docs, "text", encode, "ids array<int>, offsets array<int>", CHUNK_BYTES
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The output is binary because a slice of ids may end in the middle of a character. A null ``ids``
    array decodes to empty bytes, as does any id that is null or out of vocabulary.
    """
    tokens = vocabulary.tokens
    empty_id = len(tokens.lengths)
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        RaggedArray(tokens.values, np.append(tokens.offsets, tokens.offsets[-1]))
    )

    def decode(column: pa.Array) -> Columns:
        ids = column.flatten().fill_null(empty_id).to_numpy()
        decoded = broadcast_tokens.value.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        ends = np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy())
        return (
            column,
            RaggedArray(
                decoded.values, decoded.offsets[np.append(0, ends)]
            ).to_binary(),
        )

    schema = "ids array<int>, decoded binary"
    return replace_column(encoded, "ids", decode, schema, _CHUNK_TOKENS)
