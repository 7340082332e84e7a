"""Tests that token shards round-trip every document and their order depends only on the key."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from barloom.llm import bpe, queries, shards
from barloom.llm.feistel import FeistelPermutation
from tests.llm.support import (
    TEXT_SCHEMA,
    table,
    make_text_df,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

SEPARATOR_TOKEN_ID = 50256
SMALL_SHARD_OPTIONS = {"sequence_length": 16, "shard_sequences": 300}


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    regular_rows = [
        (n, " ".join(words(rng, rng.randrange(1, 30)))) for n in range(5, 100)
    ]
    edge_case_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice <|endoftext|> 😀")] * 2,
    ]
    return [*edge_case_rows, (4, " ".join(words(rng, 3000))), *regular_rows]


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("shard-*.bin"))]


def decode_documents(stream, tokenizer_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    segments = np.split(stream, np.flatnonzero(stream == SEPARATOR_TOKEN_ID) + 1)
    return sorted(
        reference_tokenizer.decode(ids[:-1].tolist())
        for ids in segments
        if len(ids) > 1
    )


def test_permutation_is_bijective_for_any_size():
    for size in [*range(70), 255, 256, 257, 4097]:
        permutation = FeistelPermutation(size, key=-3)
        slots = permutation.forward(np.arange(size))
        assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))
    large_permutation = FeistelPermutation(10**15 + 1, key=1)
    indices = np.arange(1000) * 10**12
    assert (
        large_permutation.backward(large_permutation.forward(indices)) == indices
    ).all()


def test_permutation_decorrelates_neighbours_and_depends_on_key():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (0, 1)
    )
    assert (
        np.abs(
            np.triu(np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]), 1)
        ).max()
        < 0.04
    )


def test_shards_round_trip_all_documents(spark, tmp_path, tokenizer, rows):
    shard_dir = str(tmp_path / "a set of shards")
    docs = with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    layout = shards.write_shards(
        docs, tokenizer, shard_dir, key=5, **SMALL_SHARD_OPTIONS
    )
    *full_shards, last_shard = shard_bytes = read_shard_bytes(shard_dir)
    assert (
        len(full_shards) >= 3
        and set(map(len, full_shards)) == {300 * 32}
        and 0 < len(last_shard) <= 300 * 32
    )

    sequences = np.frombuffer(b"".join(shard_bytes), "<u2").reshape(
        layout.n_sequences, 16
    )
    stream = sequences[layout.order.forward(np.arange(layout.n_sequences))].ravel()
    assert decode_documents(stream, tokenizer) == sorted(
        text for _, text in rows if text
    )
    for doc_id, offset, n_tokens in collect_rows(
        spark.read.parquet(f"{shard_dir}/documents.parquet")
    ):
        text = dict(rows)[doc_id]
        assert decode_documents(stream[offset : offset + n_tokens], tokenizer) == [
            text
        ] * bool(text)

    resumed = collect_rows(
        shards.read_sequences(spark, shard_dir, first_slot=421), "slot", "tokens"
    )
    assert resumed == [
        (slot, sequences[slot].tobytes()) for slot in range(421, len(sequences))
    ]
    with pytest.raises(FileExistsError):
        shards.write_shards(docs, tokenizer, shard_dir)


def test_shards_are_independent_of_row_order_partitioning_and_waves(
    spark, tmp_path, tokenizer, rows
):
    for name, input_rows, n_waves in (("one", rows, 1), ("other", rows[::-1], 9)):
        docs = make_df(spark, TEXT_SCHEMA, input_rows).repartition(min(n_waves, 3))
        shards.write_shards(
            docs, tokenizer, str(tmp_path / name), waves=n_waves, **SMALL_SHARD_OPTIONS
        )
    assert read_shard_bytes(tmp_path / "one") == read_shard_bytes(tmp_path / "other")


@pytest.mark.parametrize("contents", [[], [None]])
def test_writes_no_shards_without_tokens(spark, tmp_path, tokenizer, contents):
    shard_dir = str(tmp_path / "shards")
    assert (
        shards.write_shards(
            make_text_df(spark, contents), tokenizer, shard_dir
        ).n_shards
        == 0
    )
    assert shards.read_sequences(spark, shard_dir).isEmpty()


def test_training_sequences_query_round_trips_documents(spark, sample_dir, tokenizer):
    sequences = collect_rows(
        queries.training_sequences(spark, sample_dir), "sequence_id", "tokens"
    )
    stream = np.frombuffer(b"".join(tokens for _, tokens in sequences), "<u2")
    expected = filter(None, table(sample_dir, "documents")["text"].to_pylist())
    assert decode_documents(stream, tokenizer) == sorted(expected)
