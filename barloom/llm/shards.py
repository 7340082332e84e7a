"""Binary token shards, pre-shuffled into training order.

Documents are ordered by a hash of id and length and concatenated into one stream, each followed by
a separator token. The stream is split into fixed-length sequences, and a keyed permutation assigns
each sequence a slot. Each range of slots is one headerless file of little-endian token ids. A
trainer reads the files sequentially, and resumes at slot ``s`` by seeking to
``s % shard_sequences * stride`` in shard ``s // shard_sequences``. The output is deterministic for
the same rows and key.

    shard-00000000.bin ...   the sequences; the last in the stream is padded with separators
    documents.parquet        doc_id, first_token in the stream and n_tokens, separator included
    layout.parquet           one row with the fields of ``ShardLayout``; written last
"""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    to_byte_buffer,
    to_binary_array,
    lengths_to_offsets,
    chunk_batches,
    concat_ranges,
)
from barloom.llm.bpe import map_with_codec
from barloom.llm.codec import Codec, TrainingCodec
from barloom.llm.feistel import FeistelPermutation
from barloom.sources import files
from barloom.sources.scratch import Scratch

# Number of ranges the stream is split into. One value per range is collected and broadcast.
_NUM_RANGES = 1 << 16

_SEQUENCE_SCHEMA = "slot long, shard long, byte_offset long, sequence_id long, n_tokens long, tokens binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a sequence in the shards."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    separator_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def token_type(self) -> str:
        """The NumPy dtype of the stored token ids."""
        return f"<u{self.token_bytes}"

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        start = shard * self.shard_sequences
        return range(start, min(start + self.shard_sequences, self.n_sequences))


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08}.bin"


def write_shards(
    docs: DataFrame,
    tokenizer: str,
    shard_dir: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    separator: str = "<|endoftext|>",
    waves: int = 3,
) -> ShardLayout:
    """Tokenize the ``text`` column and write the shards to a new or empty ``shard_dir``.

    The directory must be accessible to all executors through an Arrow file system. A shard gets its
    final name only once it is complete, and a retried task writes identical bytes. Shards are
    written in ``waves`` passes; each pass rereads all tokens but shuffles only its own share.

    Null or empty texts add no tokens, and long texts span multiple sequences. Duplicate rows and
    rows with a null ``doc_id`` are written like any other; ties on id are broken by the tokens.
    Other columns are ignored, regardless of name. No shards are written if there are no tokens,
    such as for an empty table.
    """
    spark = docs.sparkSession
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    if files.list_name_suffixes(spark, shard_dir):
        raise FileExistsError(f"{shard_dir} is not empty")
    config = json.loads(Path(tokenizer).read_text("utf-8"))
    vocab = config["model"]["vocab"] | {
        t["content"]: t["id"] for t in config["added_tokens"]
    }
    token_bytes = 2 if max(vocab.values()) < 1 << 16 else 4
    separator_id = vocab[separator]

    def encode_to_binary(codec: Codec, texts: pa.Array) -> list:
        token_lists = codec.encode(texts)
        offsets = token_lists.offsets.to_numpy()
        non_empty = np.diff(offsets) > 0
        tokens = token_lists.values.to_numpy().astype(f"<u{token_bytes}")
        tokens = np.insert(tokens, offsets[1:][non_empty], separator_id)
        offsets = offsets + lengths_to_offsets(non_empty)
        return [np.diff(offsets), to_binary_array(tokens, offsets)]

    with Scratch(spark) as scratch:
        schema = "n_tokens long, tokens binary"
        encoded = map_with_codec(
            docs, tokenizer, ["doc_id"], schema, encode_to_binary, codec=TrainingCodec
        )
        stream, n_tokens = _assign_token_offsets(encoded, scratch)
        layout = ShardLayout(
            n_tokens, sequence_length, shard_sequences, token_bytes, separator_id, key
        )
        doc_offsets = stream.select("doc_id", "first_token", "n_tokens")
        doc_offsets.write.parquet(f"{shard_dir}/documents.parquet")
        boundaries = sorted(
            {layout.n_shards * wave // waves for wave in range(waves + 1)}
        )
        for start, stop in pairwise(boundaries):
            _write_wave(
                stream, layout, range(start, stop), _to_arrow_uri(spark, shard_dir)
            )
    spark.createDataFrame(pa.Table.from_pylist([asdict(layout)])).write.parquet(
        f"{shard_dir}/layout.parquet"
    )
    return layout


def read_layout(spark: SparkSession, shard_dir: str) -> ShardLayout:
    """Read the layout of a completed set of shards."""
    return ShardLayout(
        **spark.read.parquet(f"{shard_dir}/layout.parquet").first().asDict()
    )


def read_sequences(
    spark: SparkSession, shard_dir: str, first_slot: int = 0
) -> DataFrame:
    """Read the stored sequences starting at ``first_slot``, without scanning earlier slots.

    Returns ``slot``, ``shard``, ``byte_offset``, the ``sequence_id`` in the stream, ``n_tokens``
    excluding padding, and the stored bytes as ``tokens``.
    """
    layout = read_layout(spark, shard_dir)
    uri = _to_arrow_uri(spark, shard_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            all_slots = layout.slots(shard)
            slots = np.arange(
                min(max(first_slot, all_slots.start), all_slots.stop), all_slots.stop
            )
            with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
                file.seek((len(all_slots) - len(slots)) * layout.stride)
                data = np.frombuffer(file.read_buffer(), np.uint8)
            if len(data) != len(slots) * layout.stride:
                raise OSError(f"{shard_name(shard)} is not as long as the layout says")
            sequence_ids = layout.order.backward(slots)
            remaining = layout.n_tokens - sequence_ids * layout.sequence_length
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                    "byte_offset": (slots - all_slots.start) * layout.stride,
                    "sequence_id": sequence_ids,
                    "n_tokens": np.minimum(remaining, layout.sequence_length),
                    "tokens": to_binary_array(
                        data, np.arange(len(slots) + 1) * layout.stride
                    ),
                }
            )

    shard_range = range(first_slot // layout.shard_sequences, layout.n_shards)
    shard_ids = spark.range(
        shard_range.start, shard_range.stop, 1, max(len(shard_range), 1)
    )
    return shard_ids.mapInArrow(read_shards, _SEQUENCE_SCHEMA)


def _to_arrow_uri(spark: SparkSession, directory: str) -> str:
    """Convert a directory path to an Arrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    fs, path = files.get_fs_and_path(spark, directory)
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _assign_token_offsets(
    encoded: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the documents with their ``first_token`` stream offset, and the total token count."""
    window = Window.partitionBy("stretch").orderBy("doc_id", "tokens")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    range_id = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(_NUM_RANGES))
    bucketed = encoded.withColumn("stretch", range_id)
    with_offsets = scratch.save(
        bucketed.withColumn("within", running_total - F.col("n_tokens"))
    )
    lengths = (
        with_offsets.groupBy("stretch").sum("n_tokens").toArrow().sort_by("stretch")
    )
    starts = lengths_to_offsets(lengths[1].to_numpy())
    lookup = pa.table({"stretch": lengths["stretch"], "start": starts[:-1]})
    joined = with_offsets.join(
        F.broadcast(encoded.sparkSession.createDataFrame(lookup)), "stretch"
    )
    return joined.withColumn("first_token", F.expr("start + within")), int(starts[-1])


def _write_wave(
    stream: DataFrame, layout: ShardLayout, shards: range, uri: str
) -> None:
    """Split documents at sequence boundaries and write the chunks that belong to ``shards``."""
    seq_len = layout.sequence_length
    shard_tokens = layout.shard_sequences * layout.sequence_length

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in chunk_batches(batches):
            data, offsets = to_byte_buffer(docs["tokens"])
            starts = docs["first_token"].to_numpy()
            offsets = offsets // layout.token_bytes
            chunk_counts = (
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            doc_idx = np.repeat(np.arange(len(docs)), chunk_counts)
            sequence_ids = concat_ranges(starts // seq_len, chunk_counts)
            chunk_starts = np.maximum(starts[doc_idx], sequence_ids * seq_len)
            slots = layout.order.forward(sequence_ids)
            shard, position = np.divmod(
                slots * seq_len + chunk_starts % seq_len, shard_tokens
            )
            boundaries = np.append(
                offsets[doc_idx] + chunk_starts - starts[doc_idx], offsets[-1]
            )
            tokens = to_binary_array(data.view(layout.token_type), boundaries)
            batch = pa.record_batch(
                {"shard": shard, "place": position, "tokens": tokens}
            )
            yield batch.filter((shard >= shards.start) & (shard < shards.stop))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.full(shard_tokens, layout.separator_id, layout.token_type)
        n_written = 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            data, offsets = to_byte_buffer(batch["tokens"])
            chunks = np.split(
                data.view(layout.token_type), offsets[1:-1] // layout.token_bytes
            )
            for position, chunk in zip(batch["place"].to_pylist(), chunks):
                buffer[position : position + len(chunk)] = chunk
                n_written += len(chunk)
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            file.write(buffer[: len(layout.slots(shard)) * seq_len])
        fs.move(temp_path, f"{path}/{shard_name(shard)}")
        yield pa.record_batch({"written": [n_written]})

    # Slots are dense, so the range partition boundaries are known without sampling.
    (
        stream.filter("n_tokens > 0")
        .select("first_token", "tokens")
        .mapInArrow(split_documents, "shard long, place long, tokens binary")
        .repartitionById(len(shards), (F.col("shard") - shards.start).cast("int"))
        .mapInArrow(write_shard, "written long")
        .write.save(format="noop", mode="append")
    )
