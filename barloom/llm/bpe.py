"""Byte-pair encoding and decoding of documents, matching the ``tokenizers`` library.

Each transformation returns one row per input row without a shuffle, including duplicate rows and
null ids. Empty input gives empty output. Null or empty text has no tokens, texts and words are
never truncated, and merges of equal rank are applied leftmost first. ``keep_cols`` lists the
passthrough columns; others are dropped, and an output column replaces a passthrough column of the
same name. The tokenizer file is read on the driver and broadcast to the executors.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.llm.arrays import chunk_batches
from barloom.llm.codec import Codec, TrainingCodec


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    df: DataFrame, tokenizer: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` to ``token_ids``, without added special tokens, truncation or padding."""
    schema = "token_ids array<int>"
    return map_with_codec(
        df, tokenizer, keep_cols, schema, lambda codec, text: [codec.encode(text)]
    )


def decode(
    df: DataFrame, tokenizer: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into the ``decoded`` column, skipping nulls and unknown ids."""

    def decode_ids(codec: Codec, token_ids: pa.Array) -> list:
        return [codec.decode(token_ids)]

    return map_with_codec(
        df, tokenizer, keep_cols, "decoded string", decode_ids, source="token_ids"
    )


def encode_and_decode(
    df: DataFrame, tokenizer: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` to ``token_ids`` and decode them into ``decoded`` in a single pass."""

    def round_trip(codec: Codec, texts: pa.Array) -> list:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    return map_with_codec(
        df, tokenizer, keep_cols, "token_ids array<int>, decoded string", round_trip
    )


def count_tokens(
    df: DataFrame, tokenizer: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Count training tokens in ``text`` as ``n_tokens``, treating special tokens as plain text."""

    def count_batch(codec: Codec, texts: pa.Array) -> list:
        return [codec.count(texts)]

    return map_with_codec(
        df, tokenizer, keep_cols, "n_tokens long", count_batch, codec=TrainingCodec
    )


def map_with_codec(
    df: DataFrame,
    tokenizer: str,
    keep_cols: Sequence[str],
    schema: str,
    transform: Callable[[Codec, pa.Array], list],
    source: str = "text",
    codec: type[Codec] = Codec,
) -> DataFrame:
    """Apply ``transform`` to ``source``, returning ``keep_cols`` and the columns in ``schema``."""
    result_schema = StructType.fromDDL(schema)
    passthrough_df = df.select(
        *(name for name in keep_cols if name.lower() not in result_schema.names)
    )
    output_cols = [*passthrough_df.columns, *result_schema.names]
    # Python workers reuse broadcast values across tasks, so the codec and its cache persist too.
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"file": Path(tokenizer).read_text("utf-8")}
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast.value
        if "codec" not in state:
            state["codec"] = codec(state["file"])
        for batch in chunk_batches(batches):
            *passthrough, values = batch.columns
            yield pa.record_batch(
                [*passthrough, *transform(state["codec"], values)], output_cols
            )

    input_df = df.select(*passthrough_df.columns, source)
    input_df = input_df.toDF(*(f"column_{i}" for i in range(len(input_df.columns))))
    return input_df.mapInArrow(
        process_batches, StructType([*passthrough_df.schema, *result_schema])
    )
