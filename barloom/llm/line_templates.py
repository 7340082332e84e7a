"""Line deduplication using a log-template parse tree.

Each line is routed through a fixed-depth tree: first by token count, then by each of its ``depth``
leading tokens. Tokens are delimited by ASCII whitespace. A token containing a digit is treated as a
variable field and masked as ``<*>``, unless every token in the line contains one.

Within a leaf, a token's support is the number of lines that have it at the same position. A line's
template keeps its highest-support tokens: a ``similarity`` fraction of them, more than ``depth``,
plus any ties. The rest become ``<*>``. For example, "Posted by Ann in Sports" and "Posted by Bob in
News" both map to "Posted by <*> in <*>". Unlike incremental merging, this is independent of row
order, and it needs only counts, so no leaf has to fit in a single task.

Lines are split on line feeds. Blank lines have no template and are kept. Rows with the same
``doc_id`` (including null) and the same text count as one document and get the same result.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    Words,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from barloom.llm.counting import with_corpus_counts
from barloom.llm.documents import (
    KEY_FIELD,
    join_to_documents,
    document_key,
    sanitize_utf8,
    unpack_document,
)
from barloom.operators.skew import lookup_join
from barloom.sources.scratch import Scratch, materialize

WILDCARD = b"<*>"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.6,
    keep_originals: bool = False,
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` documents.

    Returns all rows and columns, with the remaining lines in ``text``, the original line count in
    ``n_lines`` and the number removed in ``n_dropped``, overwriting any columns with those names.
    Null text stays null and has no lines; empty text has one blank line. If every line is removed,
    the text becomes empty. Texts and lines are never truncated. Empty input gives empty output.

    In a large cluster of duplicates, every line recurs. With ``keep_originals``, one text per
    cluster is preserved: the document with the lowest id and its exact duplicates keep the recurring
    lines that first occur in them, provided these are longer in total than the non-recurring lines.
    """
    with Scratch(docs.sparkSession) as scratch:
        lines = _extract_templates(docs, min_documents, depth, similarity, scratch)
        lines = scratch.save(lines.withColumn("template", F.unhex(F.md5("template"))))
        recurring_lines = materialize(
            lookup_join(lines, _filter_recurring(lines, min_documents), "template")
            .groupBy("key")
            .agg(
                F.expr("collect_set(line) AS recurring"),
                F.expr(
                    "collect_set(IF(key.text_hash = first.text_hash, line, NULL)) AS original"
                ),
            )
        )

    def join_lines(indices: str) -> str:
        return f"array_join(transform({indices}, line -> lines[line]), '\\n')"

    def omit_lines(indices: str) -> str:
        return join_lines(f"array_except(sequence(0, size(lines) - 1), {indices})")

    is_exempt = f"{keep_originals} AND length({join_lines('original')}) > length({omit_lines('recurring')})"
    dropped = F.expr(f"IF({is_exempt}, array_except(recurring, original), recurring)")
    # The explode generator ensures each text is split once rather than once per line lookup.
    split_lines = F.explode(F.array(F.split("document.text", "\n")))
    return unpack_document(
        join_to_documents(docs, recurring_lines)
        .withColumn("lines", split_lines)
        .withColumn("dropped", dropped),
        text=F.expr(f"IF(dropped IS NULL, document.text, {omit_lines('dropped')})"),
        n_lines=F.expr("bigint(coalesce(array_size(lines), 0))"),
        n_dropped=F.expr("bigint(coalesce(array_size(dropped), 0))"),
    )


def recurring_templates(
    docs: DataFrame, min_documents: int = 5, depth: int = 2, similarity: float = 0.6
) -> DataFrame:
    """Return each ``template`` that :func:`drop_recurring_lines` removes, with ``n_documents``."""
    with Scratch(docs.sparkSession) as scratch:
        lines = _extract_templates(docs, min_documents, depth, similarity, scratch)
        recurring = _filter_recurring(lines, min_documents)
        return materialize(
            recurring.select(sanitize_utf8("template").alias("template"), "n_documents")
        )


def _filter_recurring(lines: DataFrame, min_documents: int) -> DataFrame:
    docs_by_template = lines.select("template", "key").distinct().groupBy("template")
    counts = docs_by_template.agg(
        F.count("*").alias("n_documents"), F.min("key").alias("first")
    )
    return counts.filter(F.col("n_documents") >= min_documents)


def _extract_templates(
    docs: DataFrame, min_documents: int, depth: int, similarity: float, scratch: Scratch
) -> DataFrame:
    """Return ``key``, ``line`` number and ``template`` for lines with enough support to recur."""
    if min_documents < 2 or depth < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "Needed: min_documents >= 2, depth >= 0 and 0 < similarity <= 1"
        )
    keep_fraction = Fraction(similarity).limit_denominator(1000)
    candidate_lines = with_corpus_counts(
        docs.select(document_key(), "text"),
        ["key"],
        partial(_LeafBlock, depth=depth),
        partial(_LeafBlock.busy_lines, least=min_documents),
        f"{KEY_FIELD}, line int, text binary",
    )
    return with_corpus_counts(
        scratch.save(candidate_lines),
        ["key", "line"],
        partial(_FieldBlock, depth=depth),
        partial(_FieldBlock.templates, least=min_documents, share=keep_fraction),
        f"{KEY_FIELD}, line int, template binary",
    ).withColumn("template", F.col("template").cast("string"))


class _LeafBlock:
    """The non-blank lines in a block of rows. ``keys`` identifies the leaf of each line."""

    def __init__(self, rows: pa.Table, depth: int) -> None:
        self.rows = rows
        self.depth = depth
        self.words = Words(rows["text"])
        data, starts = self.words.data, self.words.starts
        self.line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        line_bounds = np.searchsorted(starts, self.line_offsets)
        self.lines = np.flatnonzero(np.diff(line_bounds))
        self.firsts, self.sizes = (
            line_bounds[self.lines],
            np.diff(line_bounds)[self.lines],
        )

        self.variable = np.zeros(len(starts), bool)
        digit_offsets = np.flatnonzero(data - ord("0") <= 9)
        self.variable[np.searchsorted(starts, digit_offsets, "right") - 1] = True
        all_variable = np.logical_and.reduceat(self.variable, self.firsts)
        self.variable[
            concat_ranges(self.firsts[all_variable], self.sizes[all_variable])
        ] = False

        self.keys = mix64(self.sizes.astype(np.uint64))
        for level in range(depth):
            token_indices = self.firsts + np.minimum(level, self.sizes - 1)
            self.keys = mix64(self.keys + self.tokens(token_indices))

    def tokens(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return hashes of the tokens at ``indices``. All variable fields hash to zero."""
        return self.words.hashes(indices) * ~self.variable[indices]

    def busy_lines(self, leaf_sizes: np.ndarray, least: int) -> pa.Table:
        """Return the lines whose leaf contains ``least`` or more lines."""
        candidates = self.lines[leaf_sizes >= least]
        first_lines = np.searchsorted(self.line_offsets, self.words.text_offsets)
        row_indices = np.searchsorted(first_lines, candidates, "right") - 1
        return pa.table(
            {
                "key": self.rows["key"].take(row_indices),
                "line": (candidates - first_lines[row_indices]).astype(np.int32),
                "text": to_binary_array(self.words.data, self.line_offsets).take(
                    candidates
                ),
            }
        )


class _FieldBlock(_LeafBlock):
    """A block with one line per row. ``keys`` identifies each (leaf, position, token) triple."""

    def __init__(self, rows: pa.Table, depth: int) -> None:
        super().__init__(rows, depth)
        position_keys = np.repeat(self.keys, self.sizes) + concat_ranges(
            0, self.sizes
        ).astype(np.uint64)
        self.keys = mix64(mix64(position_keys) + self.tokens(slice(None)))

    def templates(self, support: np.ndarray, least: int, share: Fraction) -> pa.Table:
        """Return templates for lines whose retained tokens all have support >= ``least``."""
        n_required = -(-self.sizes * share.numerator // share.denominator)
        n_required = np.maximum(n_required, np.minimum(self.sizes, self.depth + 1))
        line_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        sorted_support = np.sort(line_indices << 32 | support) & 0xFFFFFFFF
        cutoffs = sorted_support[self.firsts + self.sizes - n_required]

        tokens = to_binary_array(self.words.data, self.words.borders).take(
            2 * np.arange(len(line_indices))
        )
        tokens = pc.if_else(
            self.variable | (support < cutoffs[line_indices]), WILDCARD, tokens
        )
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.sizes), tokens
        )
        line_keys = self.rows.select(["key", "line"])
        return line_keys.append_column(
            "template", pc.binary_join(token_lists, b" ")
        ).filter(cutoffs >= least)
