"""Helpers for reading documents and joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_FIELD = f"key {_KEY_TYPE}"


def sanitize_utf8(column_name: str = "text") -> Column:
    """Return a column as ``text``, replacing invalid UTF-8 (which Spark allows) with U+FFFD."""
    return F.make_valid_utf8(column_name).alias("text")


def document_key() -> Column:
    """Build the join ``key``, shared only by rows with the same id (possibly null) and text."""
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE).alias("key")


def join_to_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``document`` struct and left join ``results`` on ``key``.

    The struct prevents name collisions between the caller's columns and the result columns.
    """
    return docs.select(F.struct("*").alias("document"), document_key()).join(
        results, "key", "left"
    )


def unpack_document(packed_docs: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``document`` struct, adding or replacing the given columns."""
    document = F.col("document")
    for name, value in columns.items():
        document = document.withField(name, value)
    return packed_docs.select(document.alias("document")).select("document.*")
