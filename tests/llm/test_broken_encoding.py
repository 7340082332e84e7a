"""Crawled text may contain invalid UTF-8. Spark stores it as is, so operators must tolerate it."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm import bpe, credentials, jaccard, language, packing, queries, shards
from barloom.llm.line_templates import drop_recurring_lines, recurring_templates
from barloom.llm.main_text import extract_main_text
from tests.support import make_df, collect_rows

pytestmark = pytest.mark.concurrent

# Deliberately malformed: a Latin-1 letter, an invalid byte and a truncated multi-byte sequence.
INVALID_UTF8 = b"caf\xe9 au \xff lait \xe2\x82"
REPAIRED_TEXT = "caf� au � lait �"


def make_documents(spark, *contents):
    rows = [
        (doc_id, content, "fr", f"s{doc_id}") for doc_id, content in enumerate(contents)
    ]
    docs = make_df(
        spark, "doc_id BIGINT, text BINARY, lang STRING, source STRING", rows
    )
    return docs.withColumn("text", F.col("text").cast("string"))


def collect_text_bytes(docs):
    return collect_rows(docs.select("doc_id", F.col("text").cast("binary")))


def test_near_duplicate_detection_handles_invalid_utf8(spark):
    components_df = jaccard.jaccard_components(
        make_documents(spark, INVALID_UTF8, INVALID_UTF8, b"other")
    )
    assert collect_rows(components_df) == [(0, 1, 0), (1, 1, 0), (2, 1, 2)]


def test_language_identification_handles_invalid_utf8(spark):
    docs = make_documents(spark, INVALID_UTF8, b"\xff\xfe")
    predictions_df = language.identify_language(docs, language.fit_language_model(docs))
    assert collect_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (0, "fr"),
        (1, "und"),
    ]


def test_secret_scan_and_redaction_handle_invalid_utf8(spark):
    # The token is a fake test credential.
    docs = make_documents(spark, INVALID_UTF8 + b" token=madeup \xe9!", INVALID_UTF8)
    spans = credentials.scan_secrets(docs).select("doc_id", F.inline("spans"))
    assert collect_rows(spans) == [
        (0, "assign", len(REPAIRED_TEXT) + 7, len(REPAIRED_TEXT) + 13)
    ]
    assert collect_text_bytes(credentials.redact_secrets(docs)) == [
        (0, f"{REPAIRED_TEXT} token=[SECRET] �!".encode()),
        (1, INVALID_UTF8),
    ]


def test_invalid_utf8_does_not_shift_redaction_offsets(spark):
    rng = random.Random(0)
    noise_samples = [
        bytes(rng.choices(b"\x80\xa0\xbf\xc3\xe2\xed\xf0\xff ", k=12))
        for _ in range(300)
    ]
    # The token is a fake test credential.
    docs = make_documents(
        spark, *(b"%b token=madeup %b." % (noise, noise) for noise in noise_samples)
    )
    redacted = collect_rows(credentials.redact_secrets(docs), "text")
    assert {re.sub(r"[^!-~]", "", text) for (text,) in redacted} == {"token=[SECRET]."}


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.TRAINING_TOKENIZER])
def test_tokenization_handles_invalid_utf8(spark, name):
    tokenized_df = bpe.encode_and_decode(
        make_documents(spark, INVALID_UTF8, REPAIRED_TEXT.encode()),
        bpe.get_tokenizer_path(name),
    )
    invalid_row, repaired_row = tokenized_df.drop("doc_id").collect()
    assert invalid_row == repaired_row


def test_line_deduplication_handles_invalid_utf8(spark):
    docs = make_documents(
        spark, b"one\n" + INVALID_UTF8, INVALID_UTF8 + b"\ntwo \xff", b"alone \xff"
    )
    assert collect_text_bytes(drop_recurring_lines(docs, min_documents=2)) == [
        (0, b"one"),
        (1, "two �".encode()),
        (2, b"alone \xff"),
    ]
    assert collect_rows(recurring_templates(docs, min_documents=2)) == [
        (REPAIRED_TEXT, 2)
    ]


def test_packing_and_sharding_handle_invalid_utf8(spark, tmp_path):
    docs = make_documents(spark, INVALID_UTF8, REPAIRED_TEXT.encode())
    tokenizer = bpe.get_tokenizer_path(queries.TRAINING_TOKENIZER)
    (invalid_length,), (repaired_length,) = collect_rows(
        packing.pack_documents(docs, tokenizer), "n_tokens"
    )
    assert invalid_length == repaired_length > 0
    assert shards.write_shards(docs, tokenizer, f"{tmp_path}/shards").n_tokens == 2 * (
        repaired_length + 1
    )


def test_pipeline_handles_invalid_utf8(spark, tmp_path):
    docs = make_documents(spark, INVALID_UTF8, INVALID_UTF8, b"\xff").withColumn(
        "n_chars", F.length("text")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [(0,)]


def test_main_text_extraction_handles_invalid_utf8(spark):
    pages = make_documents(spark, b"<p>" + INVALID_UTF8 + b"</p>").withColumnRenamed(
        "text", "html"
    )
    assert collect_rows(extract_main_text(pages, carry=["doc_id"])) == [
        (0, REPAIRED_TEXT, len(REPAIRED_TEXT))
    ]
