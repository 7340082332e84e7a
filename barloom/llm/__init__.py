"""Operators that turn a raw corpus into training data for language models.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. Intermediate tables are checkpointed to ``spark.checkpoint.dir``, so jobs tolerate
the loss of any executor. :mod:`barloom.llm.queries` applies each operator to a directory of tables.

All operators tolerate invalid UTF-8. Invalid bytes are read as U+FFFD wherever text is parsed or
rewritten. Deduplication compares the raw bytes, and unmodified text preserves them.
"""
