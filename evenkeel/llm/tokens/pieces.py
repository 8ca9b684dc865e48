"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

The model is loaded on the driver and serialised with the tasks. See ``lattice`` for the algorithm.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.types import StructType

from evenkeel.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    slice_by_size,
    parent_indices_at,
    segmented_sum,
    slice_by_text_bytes,
)
from evenkeel.llm.common.frames import temp_column_name, text_or_empty
from evenkeel.llm.tokens.lattice import LatticeEncoder
from evenkeel.llm.tokens.vocabulary import Vocabulary, load_vocabulary

_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_PIECES = 1 << 18
_ENCODED_SCHEMA = "piece_ids array<int>, n_pieces long, round_trip boolean"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text"
) -> DataFrame:
    """Encode each text in full, matching the SentencePiece library, without BOS or EOS pieces.

    Returns one row per input row, including duplicates, with the ``keep`` columns, ``piece_ids``, ``n_pieces`` and
    ``round_trip``. The last flags whether decoding reproduces the text, which holds unless the text contains the
    model's space mark. Null or empty text has no pieces. Output columns replace ``keep`` columns of the same name,
    and empty input gives an empty result.
    """
    encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    temp_col = temp_column_name()
    input_df = docs.select(
        *keep, make_valid_utf8(text_or_empty(text_col)).alias(temp_col)
    ).drop(*encoded_schema.names)
    schema = StructType(input_df.drop(temp_col).schema.fields + encoded_schema.fields)
    return input_df.mapInArrow(
        partial(_encode_batches, load_vocabulary(model_path), temp_col), schema
    )


def decode_pieces(
    df: DataFrame,
    model_path: str,
    *,
    ids_col: str = "piece_ids",
    text_col: str = "text"
) -> DataFrame:
    """Decode the piece IDs in ``ids_col`` into ``text_col``, replacing that column if it exists.

    Control pieces are dropped, and each byte piece that is not part of a valid character decodes to U+FFFD. An empty
    list gives an empty string. A null list, or one containing a null or out-of-vocabulary ID, gives null.
    """
    vocabulary = load_vocabulary(model_path)

    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode(vocabulary, ids)

    return df.withColumn(
        text_col, arrow_udf(decode_ids, "string")(col(ids_col).cast("array<long>"))
    )


def _encode_batches(
    vocabulary: Vocabulary, text: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = LatticeEncoder(vocabulary)
    for batch in batches:
        for docs in (
            batch[part]
            for part in slice_by_text_bytes(batch[text], _ENCODE_BATCH_BYTES)
        ):
            ids = encoder.encode(docs[text])
            encoded = docs.drop_columns(text).append_column("piece_ids", ids)
            encoded = encoded.append_column(
                "n_pieces", ids.value_lengths().cast(pa.int64())
            )
            yield encoded.append_column(
                "round_trip", pc.equal(_decode(vocabulary, ids), docs[text])
            )


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    slices = slice_by_size(
        ids.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_PIECES
    )
    return pa.concat_arrays([_decode_slice(vocabulary, ids[part]) for part in slices])


def _decode_slice(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    in_vocab = (ids >= 0) & (ids < len(vocabulary.surfaces))
    ids = np.where(in_vocab, ids, 0).astype(np.int32)
    data, piece_offsets = flatten_bytes(vocabulary.surfaces.take(ids))
    bounds = piece_offsets[offsets]
    non_empty = np.diff(bounds) > 0
    # A leading space mark is the dummy prefix added by the encoder.
    has_prefix = vocabulary.marked[
        ids[parent_indices_at(bounds[:-1][non_empty], piece_offsets)]
    ]

    # A UTF-8 character cannot span a text boundary or a control piece.
    split_offsets = np.union1d(bounds, piece_offsets[:-1][np.diff(piece_offsets) == 0])
    data, decoded_offsets = flatten_bytes(
        _decode_utf8_lossy(to_binary_array(data, split_offsets))
    )
    bounds = decoded_offsets[np.searchsorted(split_offsets, bounds)]
    prefix_pos = bounds[:-1][non_empty][has_prefix]
    texts = to_binary_array(
        np.delete(data, prefix_pos), bounds - np.searchsorted(prefix_pos, bounds)
    ).cast(pa.string())
    return pc.if_else(
        pc.and_(id_lists.is_valid(), segmented_sum(~in_vocab, offsets) == 0),
        texts,
        None,
    )


def _decode_utf8_lossy(binaries: pa.Array) -> pa.Array:
    try:
        return binaries.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            binary.decode(errors="surrogateescape") for binary in binaries.to_pylist()
        )
        return pa.array(
            [
                re.sub(r"[\udc80-\udcff]", "\N{REPLACEMENT CHARACTER}", text)
                for text in escaped
            ]
        )
