"""Test byte-pair encoding against ``tokenizers``, and naive merging on random vocabularies."""

import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barloom.llm import bpe, queries
from barloom.llm.backtracking import WordEncoder, byte_alphabet
from barloom.llm.codec import Codec, TrainingCodec
from tests.llm.support import TEXT_SCHEMA, table, make_text_df, with_clashing_columns
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.TRAINING_TOKENIZER]


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(0)
    fragments = [
        "the",
        "ING",
        "tion",
        "'s",
        "'LL",
        "'",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    fragments += [
        "\xa0",
        "\x85",
        " ",
        "　",
        "\x1c",
        "\x00",
        "é",
        "́",
        "ß",
        "İ",
        "ΟΣ",
        "×",
    ]
    fragments += [
        "日本語",
        "한",
        "😀",
        "2024",
        "½",
        "!.",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    code_points = [*range(0x600), *rng.sample(range(0xD800), 2000)]
    code_points += rng.sample(range(0xE000, 0x32000), 2000)
    return (
        texts
        + [f"a{chr(code)}B {chr(code)}" for code in code_points]
        + ["a" * 3001, "ab" * 999]
    )


@pytest.mark.parametrize("kind", [Codec, TrainingCodec])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_tokenizers_library_on_edge_cases(awkward_texts, name, kind):
    reference = Tokenizer.from_file(bpe.get_tokenizer_path(name))
    reference.encode_special_tokens = kind is TrainingCodec
    expected = [
        reference.encode(text, add_special_tokens=False).ids for text in awkward_texts
    ]
    codec = kind(Path(bpe.get_tokenizer_path(name)).read_text("utf-8"))
    encoded = codec.encode(pa.array(awkward_texts))
    assert encoded.to_pylist() == expected
    assert codec.count(pa.array(awkward_texts)).tolist() == list(map(len, expected))
    truncated = [ids[1:] for ids in expected]
    assert codec.decode(pa.array(expected + truncated)).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected + truncated
    ]


def test_backtracking_matches_naive_merging_on_random_vocabularies():
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 25:
            pair = rng.choice(tokens), rng.choice(tokens[: rng.choice([3, 30])])
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        vocab = {
            token: token_id
            for token_id, token in enumerate([*byte_alphabet(), *tokens[3:]])
        }
        encoder = WordEncoder({"vocab": vocab, "merges": merges})
        for _ in range(30):
            parts = list(word := "".join(rng.choices(tokens, k=rng.randint(1, 5))))
            while applicable_merges := set(pairwise(parts)).intersection(merges):
                i = list(pairwise(parts)).index(
                    min(applicable_merges, key=merges.index)
                )
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            assert encoder.encode(word.encode()) == [vocab[part] for part in parts]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, " twice\n")] * 2,
        (4, "xy" * 150_000),
    ]
    tokenizer = bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)
    encoded = bpe.encode(
        with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows)), tokenizer
    )
    assert collect_rows(bpe.decode(encoded, tokenizer)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode_and_decode(make_text_df(spark, []), tokenizer).isEmpty()


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = [(1, None, "old"), (2, [None, 320, -1, 10**6, 320], "old")]
    encoded = make_df(spark, "doc_id INT, token_ids ARRAY<INT>, decoded STRING", rows)
    decoded = bpe.decode(
        encoded, bpe.get_tokenizer_path(queries.WORD_TOKENIZER), ["doc_id", "decoded"]
    )
    assert collect_rows(decoded) == [(1, ""), (2, "a</w> a</w>")]


def test_rejects_unsupported_tokenizer():
    definition = json.loads(
        Path(bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)).read_text("utf-8")
    )
    with pytest.raises(ValueError, match="supported"):
        Codec(json.dumps(definition | {"normalizer": {"type": "Strip"}}))


def test_token_digests_query_matches_reference(spark, sample_dir):
    reference = Tokenizer.from_file(bpe.get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in collect_rows(table(sample_dir, "documents"), "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert collect_rows(queries.token_digests(spark, sample_dir)) == expected
