"""Secret scanning that correlates the components of a credential, using only Spark SQL functions.

Detectors find identifiers, secrets and endpoints. A strong candidate is always reported. A weak
one, such as a user name, a short password or a host, is reported only if a candidate with another
role lies within ``reach`` characters in the same scope, and one of the two is a secret or strong.
Scopes end at blank lines and before ``[section]`` headings.

Span offsets are zero-based code point positions with an exclusive end. By default a span covers
only the value, not the name before it; spans with the same start follow the order of ``DETECTORS``.
Null text is treated as empty, and text is never truncated. Every input row gets a result, including
duplicates and rows with a null id, and empty input yields empty output. Columns other than
``doc_id`` and ``text`` are not read, regardless of their names.
"""

from codecs import BOM_UTF32_BE
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.documents import (
    join_to_documents,
    document_key,
    sanitize_utf8,
    unpack_document,
)
from barloom.operators.rows import with_column_once
from barloom.sources.scratch import Scratch, materialize


class Detector(NamedTuple):
    """A regex rule for leftmost, non-overlapping matches of ``value`` preceded by ``lead``.

    Values shorter than ``shortest`` are dropped. Every match contains one of the ``cues``, so they
    serve as a substring prefilter for the slower regex.
    """

    kind: str
    role: str
    lead: str
    value: str
    shortest: int = 1
    strong: bool = False
    cues: tuple[str, ...] = ()


def _assignment_pattern(name_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*+[:=]\x20*+["']?"""


_SEPARATORS = (":", "=")

_MIXED_BASE64 = (
    r"(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z]*+[0-9+/])"
    r"[A-Za-z0-9+/]++={0,2}"
)

# This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        r"[A-Za-z0-9+/_.=-]+",
        shortest=6,
        strong=True,
        cues=_SEPARATORS,
    ),
    Detector(
        "access", "identifier", "", r"AKIA[A-Z0-9]{16,}", strong=True, cues=("AKIA",)
    ),
    Detector("hex", "secret", "", r"[0-9a-f]{24,}", strong=True),
    Detector("identifier", "identifier", "", r"ASIA[A-Z0-9]{16,}", cues=("ASIA",)),
    Detector(
        "identifier",
        "identifier",
        _assignment_pattern("user(?:_?name)?|login|(?:client|app|account|key)[_-]?id")
        + r"|://(?=[^\s:/@]++:[^\s/@]++@)",
        r"[A-Za-z0-9+_.%-]+(?:@[A-Za-z0-9.-]+)?",
        cues=_SEPARATORS,
    ),
    Detector(
        "password",
        "secret",
        _assignment_pattern("pass(?:word|wd|phrase)?|pwd|secret|token|key")
        + r"|://[^\s:/@]*+:(?=[^\s/@]++@)",
        r"""[^\s"',;\[](?:[^\s/@]{0,255}+(?=@[\w-]+[.:/])|[^\s"',;]*)""",
        cues=_SEPARATORS,
    ),
    Detector("key", "secret", r"(?<![A-Za-z0-9+/])", _MIXED_BASE64),
    Detector(
        "endpoint",
        "endpoint",
        _assignment_pattern("host(?:name)?|server|endpoint")
        + r"(?![\w+:]{1,20}://)|://(?:[^\s/@]*+@)?",
        r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?",
        cues=_SEPARATORS,
    ),
)

_SCOPE_END = Detector(
    "scope", "scope", "", r"\n(?=[\t\r ]*+(?:\n|\[[\w .-]++\][\t\r ]*+\n))"
)


def scan_secrets(
    docs: DataFrame, reach: int = 256, with_names: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of kind, start and end, in text order.

    ``with_names`` extends strong candidates to the full match, so an assignment starts at its name.
    """
    doc_spans = docs.select(document_key()).join(
        _find_secret_spans(docs, reach, with_names), "key", "left"
    )
    return doc_spans.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", reach: int = 256
) -> DataFrame:
    """Replace detected spans in ``text`` with a placeholder, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null text stays null.
    """
    spans = _find_secret_spans(docs, reach).select("key", F.inline("spans"))
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_sql = "IF(covered IS NULL OR start > covered, struct(nvl(covered, 0) AS first, start), NULL)"
    gaps = (
        spans.withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("key")
        .agg(
            F.expr(f"sort_array(collect_list({gap_sql})) AS gaps"),
            F.max("end").alias("tail"),
        )
    )
    segments = _extract_segments(
        sanitize_utf8("document.text"), F.col("gaps"), F.col("tail")
    )
    redacted = F.when(F.col("gaps").isNotNull(), F.array_join(segments, placeholder))
    return unpack_document(
        join_to_documents(docs, gaps), text=F.coalesce(redacted, "document.text")
    )


def _extract_segments(text: Column, gaps: Column, tail_start: Column) -> Column:
    """Extract the substrings from each gap's ``first`` to ``start``, and from ``tail_start`` on.

    ``substr`` scans a string from its beginning, which would take quadratic time on a long text
    with many secrets. UTF-32 uses four bytes per code point, which allows constant-time seeks.
    """

    def slice_segments(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, stop: Column) -> Column:
            segment_bytes = F.substr(utf32_bytes, 4 * start + 1, 4 * (stop - start))
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

        gap_segments = F.transform(
            gaps, lambda gap: decode_segment(gap["first"], gap["start"])
        )
        return F.array_append(gap_segments, decode_segment(tail_start, F.length(text)))

    # Bind the text to a lambda argument so it is encoded once rather than once per segment.
    return F.transform(F.array(F.encode(text, "UTF-32")), slice_segments)[0]


def _find_secret_spans(
    docs: DataFrame, reach: int, with_names: bool = False
) -> DataFrame:
    """Return the ``key`` and ``spans`` of each document with at least one reported span."""
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.save(_find_candidates(docs))
        strong = candidates.filter("strong")
        if with_names:
            strong = strong.withColumn("start", F.col("end") - F.col("match_width"))
        reported = strong.unionByName(_corroborate_weak_candidates(candidates, reach))
        sorted_spans_sql = "sort_array(collect_set(struct(start, detector, kind, end)))"
        spans_sql = f"transform({sorted_spans_sql}, span -> struct(span.kind, span.start, span.end)) AS spans"
        return materialize(reported.groupBy("key").agg(F.expr(spans_sql)))


def _find_matches(detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches in ``text``, each with its ``step`` and value ``width``.

    ``step`` is the distance from the end of the previous match to the end of this one. Spark does
    not expose match positions, so they are derived from the lengths of the matches and their gaps.
    """
    pattern = F.lit(f"(?:{detector.lead})({detector.value})")
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )
    matches = F.transform(
        segments,
        lambda segment, ordinal: F.struct(
            F.lit(detector_index).alias("detector"),
            ordinal.alias("ordinal"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step"),
            F.length(segment["value"]).alias("width"),
            F.length(segment["match"]).alias("match_width"),
        ),
    )
    has_match = F.regexp_like("text", pattern)
    if detector.cues:
        has_match = reduce(or_, map(F.col("text").contains, detector.cues)) & has_match
    return F.when(has_match, matches).otherwise(F.array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate, with its offsets and scope, without shuffling the text."""
    detectors = (*DETECTORS, _SCOPE_END)
    *candidates, scope_ends = (
        _find_matches(*indexed_detector) for indexed_detector in enumerate(detectors)
    )
    matches = (
        with_column_once(
            docs.select(document_key(), sanitize_utf8()), "found", F.concat(*candidates)
        )
        .filter(F.size("found") > 0)
        .select("key", F.inline(F.concat("found", scope_ends)))
        .filter("width IS NOT NULL")
        .repartition("key")
        .distinct()
    )
    detector_columns = {
        name: F.lit([getattr(detector, name) for detector in detectors])[
            F.col("detector")
        ]
        for name in ("kind", "role", "shortest", "strong")
    }
    detector_window = Window.partitionBy("key", "detector").orderBy("ordinal")
    doc_window = Window.partitionBy("key").orderBy("start", "end", "detector")
    return (
        matches.withColumn("end", F.sum("step").over(detector_window).cast("int"))
        .withColumns({"start": F.col("end") - F.col("width"), **detector_columns})
        .filter("width >= shortest")
        .withColumn(
            "scope", F.count_if(F.col("role") == _SCOPE_END.role).over(doc_window)
        )
        .withColumn("before", F.lag(F.struct("start", "end")).over(doc_window))
        # Deduplicate spans matched by two detectors, unless both are strong.
        .filter(
            f"role != '{_SCOPE_END.role}' AND (strong OR NOT before <=> struct(start, end))"
        )
        .select(
            "key",
            "scope",
            "detector",
            "kind",
            "role",
            "strong",
            "start",
            "end",
            "match_width",
        )
    )


def _corroborate_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak candidates that have a complementary candidate nearby, once per matching bin.

    This is a range join on bins of width ``reach``, so each candidate is compared only with its
    neighbours, regardless of how many candidates its scope contains.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bounds = f"greatest(start - {margin}, 0)", f"bigint(end) + {margin}"
        bin_range_sql = ", ".join(f"({bound}) div {max(reach, 1)}" for bound in bounds)
        return df.withColumn("bin", F.expr(f"explode(sequence({bin_range_sql}))"))

    join_condition = f"""weak.key = other.key AND weak.scope = other.scope AND weak.bin = other.bin
        AND weak.role != other.role AND (other.strong OR 'secret' IN (weak.role, other.role))
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach}"""
    weak = explode_bins(candidates.filter("NOT strong"), reach)
    other = explode_bins(candidates, 0)
    return (
        weak.alias("weak")
        .join(other.alias("other"), F.expr(join_condition), "semi")
        .drop("bin")
    )
