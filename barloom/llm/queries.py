"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    bpe,
    credentials,
    jaccard,
    language,
    line_templates,
    packing,
    shards,
)
from barloom.llm.main_text import extract_main_text
from barloom.llm.nearest import nearest_neighbours
from barloom.llm.vector_duplicates import near_duplicate_vectors
from barloom.operators.rows import ensure_min_partitions
from barloom.sources.inputs import table_path
from barloom.sources.scratch import create_temp_dir

WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the ids ``held_out`` from training.

    Rows with a null id are also excluded from training; their ``held_out`` is null.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the strong detectors' matches.

    A strong span covers its detector's full match, so an assignment includes the variable name.
    """
    strong_kinds = [
        detector.kind for detector in credentials.DETECTORS if detector.strong
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    docs = read_table(spark, data_dir, "documents")
    return credentials.scan_secrets(docs, with_names=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of both results."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.encode_and_decode(
        docs, tokenizer or bpe.get_tokenizer_path(WORD_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token contexts, each with no duplicate source or text."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, tokenizer or bpe.get_tokenizer_path(TRAINING_TOKENIZER)
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order, and read every sequence back.

    Without an ``output_dir``, the shards stay in shared scratch storage until the application ends.
    """
    shard_dir = output_dir or create_temp_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    shards.write_shards(
        docs, tokenizer or bpe.get_tokenizer_path(TRAINING_TOKENIZER), shard_dir
    )
    return shards.read_sequences(spark, shard_dir)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.9 or more, marking one per cluster as kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching the full table."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings)
