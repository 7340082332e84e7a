"""Five-stage pipeline that turns raw documents into packed training contexts.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema,
including extra columns of any name, and keep ``n_chars`` in sync with the text. Every stage reads
texts without truncation, breaks ties as its operator does, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, credentials, jaccard, language, line_templates, packing
from barloom.llm.documents import unpack_document
from barloom.llm.queries import TRAINING_TOKENIZER, read_table
from barloom.sources.scratch import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on labelled documents, set ``lang`` to the prediction, and drop unidentified documents.

    Texts that are null, contain no letters, or score below 0.5 are dropped. A null ``lang`` is
    filled in; if no document is labelled, none can be identified. Duplicate rows are kept.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match a recurring template and drop documents left blank as a result.

    The first document in a large group of duplicates keeps its text so the next stage can select
    it. Its near-duplicates keep only the lines that differ too much to share a template, and may
    then survive deduplication as distinct short documents. Null and already blank texts are kept.
    Duplicate rows and rows with a null id get no special handling.
    """
    document_struct = F.struct("*").withField("text", F.lit(""))
    nested_df = docs.select("doc_id", "text", document_struct.alias("document"))
    cleaned_df = line_templates.drop_recurring_lines(nested_df, keep_originals=True)
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return _with_length(unpack_document(filtered_df, text=F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null texts and texts with no words never count as duplicates and are kept. Rows are
    deduplicated by id, and rows with a null id are dropped.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[SECRET]``. No rows are dropped, and null texts stay null."""
    return _with_length(credentials.redact_secrets(docs))


def pack_contexts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a context, skipping texts with no tokens."""
    return packing.pack_documents(docs, bpe.get_tokenizer_path(TRAINING_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_contexts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
