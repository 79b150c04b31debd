"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from tillstar.llm.packing import assemble_sequences, pack
from tillstar.llm.tokenizing import tokenize_documents, tokenizer_path

MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TRAINING_TOKENIZER = "word_bpe_49k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize all documents and pack their token ids into one row per training sequence."""
    return assemble_sequences(
        pack(_tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, for loaders that do their own tokenization.

    Token ids are never stored or shuffled. A loader can verify its ids against ``ids_crc32``.
    """
    pieces = (
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack(pieces, SEQUENCE_TOKENS).select(
        *pieces.columns, "sequence_id", "offset", "copy"
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return tokenize_documents(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
