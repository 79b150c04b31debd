"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from tillstar.functions.columns import named
from tillstar.llm.batches import (
    SLICE_BYTES,
    WordCache,
    concat_lists,
    lengths_to_offsets,
    split_words,
    text_slices,
    expand_run_lengths,
)
from tillstar.schema import BIGINT, INT, struct_of

ID_TYPE = np.dtype("<u4")

# ASCII letters and accented Latin-1 letters.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{_PLAIN_LETTERS}]+[.,]?$"


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(folder, file_name)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into ``doc_id, piece, start, length, ids`` rows of up to ``max_tokens``.

    ``end_id`` is appended to every document, so a null or empty text yields a single one-token
    piece. Only a document's last piece can be shorter than ``max_tokens``. ``ids`` holds
    little-endian uint32 values. Special tokens in the input are encoded as ordinary text. Rows are
    tokenized independently regardless of id. Other columns are ignored. Empty input gives no rows.

    ``tokenizer_file`` is read on the driver. Set ``by_word`` for a tokenizer that is
    case-insensitive, drops whitespace and splits letters from punctuation. This produces the same
    ids several times faster, because each task caches the tokens of each word.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1.")
    texts_df = docs.select(named(doc_id), named(text)).toDF("doc_id", "text")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    id_type = texts_df.schema["doc_id"].dataType
    schema = struct_of(
        doc_id=id_type, piece=INT, start=BIGINT, length=BIGINT, ids=BinaryType()
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json.value, by_word)
            for row_slice in text_slices(batch["text"], 3 * SLICE_BYTES):
                row_indices, *pieces = _split_into_pieces(
                    encode(batch["text"][row_slice]), max_tokens, end_id
                )
                yield pa.record_batch(
                    [batch["doc_id"][row_slice].take(row_indices), *pieces],
                    arrow_schema,
                )

    return texts_df.mapInArrow(tokenize, schema)


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [encode_text(text or "") for text in texts.to_pylist()],
            pa.list_(pa.uint32()),
        )

    if not by_word:
        return encode_texts

    # The pre-tokenizer never splits a word of plain letters, so such a word can be normalized per
    # character and passed directly to the model.
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): split(normalize(letter))[0][0] for letter in _PLAIN_LETTERS
    }
    tokenize_word = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, offsets = array("I"), [0]
        for word in words:
            if word.strip(_PLAIN_LETTERS):
                ids.extend(encode_text(word))
            else:
                ids.extend(
                    [token.id for token in tokenize_word(word.translate(char_map))]
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids))

    cache = WordCache(encode_words)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = cache.joined(_normalize_words(dict_encoded.dictionary))
        return concat_lists(ids.take(dict_encoded.indices), words.offsets)

    return encode_by_word


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation to improve the cache hit rate."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _split_into_pieces(encoded: pa.ListArray, max_tokens: int, end_id: int) -> tuple:
    """Return each piece's source row index and its ``piece, start, length, ids`` columns."""
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    token_counts = np.diff(offsets).astype(np.int64) + 1
    row_indices, piece = expand_run_lengths(-(-token_counts // max_tokens))
    start = piece * max_tokens
    length = np.minimum(token_counts[row_indices] - start, max_tokens)
    byte_offsets = (ID_TYPE.itemsize * lengths_to_offsets(length)).astype(np.int32)
    data = pa.Array.from_buffers(
        pa.binary(), len(piece), [None, *map(pa.py_buffer, (byte_offsets, ids))]
    )
    return row_indices, piece.astype(np.int32), start, length, data
