"""Byte-pair encoding and decoding of a text column.

Texts are pre-tokenized by `pieces`, then encoded by dynamic programming in `prefix_encoder`. No
shuffle is needed. The vocabulary tables are broadcast; their size does not depend on the corpus.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.pieces import PreTokenizer
from tillwatch.llm.prefix_encoder import PrefixEncoder
from tillwatch.llm.rows import text_or_empty
from tillwatch.llm.tasks import make_chunked_udf, broadcast_with_code
from tillwatch.llm.vocabularies import MergeVocabulary

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Larger chunks contain more duplicate pieces, which are encoded only once.
_CHUNK_BYTES = 3 * 2**20


def encode_texts(docs: DataFrame, vocabulary: MergeVocabulary) -> DataFrame:
    """Add `token_ids`, the encoding of the full text, without truncation, padding or added markers.

    Special tokens that appear literally in the text map to their ids. Null or empty text has no
    tokens. Rows are encoded independently, so document ids and duplicates do not affect the result.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts.to_pylist())

    return docs.withColumn(
        "token_ids",
        make_chunked_udf(encode, _TOKEN_IDS_TYPE, _CHUNK_BYTES)(text_or_empty()),
    )


def decode_tokens(df: DataFrame, vocabulary: MergeVocabulary) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 bytes become U+FFFD, and a null list decodes to
    an empty string.
    """
    tokens = broadcast_with_code(
        df.sparkSession, pa.array([*vocabulary.tokens, b""], pa.binary())
    )

    def decode(id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(tokens.value) - 1
        token_bytes = tokens.value.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.insert(
            np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy()), 0, 0
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return [data.decode(errors="replace") for data in joined.to_pylist()]

    return df.withColumn("decoded", make_chunked_udf(decode, pa.string())("token_ids"))


class Encoder:
    """Byte-pair encoder for batches of texts."""

    def __init__(self, vocabulary: MergeVocabulary):
        self._splitter = PreTokenizer(vocabulary.special_ids)
        self._prefixes = PrefixEncoder(vocabulary)
        self._specials = pa.array(list(vocabulary.special_ids), pa.binary())
        self._special_ids = pa.array(
            [[token_id] for token_id in vocabulary.special_ids.values()],
            _TOKEN_IDS_TYPE,
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct piece only once."""
        pieces = self._splitter.split(texts)
        dict_encoded = pieces.values.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        byte_offsets = np.insert(
            np.cumsum(pc.binary_length(distinct_pieces).to_numpy()), 0, 0
        )
        data = np.frombuffer(
            distinct_pieces.buffers()[2], np.uint8, count=byte_offsets[-1]
        )
        values, offsets = self._prefixes.encode(data, byte_offsets)

        ordinary_ids = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        special_ids = self._special_ids.take(
            pc.index_in(distinct_pieces, self._specials)
        )
        ids = pc.coalesce(special_ids, ordinary_ids).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)
