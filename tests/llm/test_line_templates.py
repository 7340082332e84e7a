"""Tests that lines matching recurring templates are removed and all other text is preserved."""

import random

import pytest

from barloom.llm import queries, statements
from barloom.llm.line_templates import drop_recurring_lines, recurring_templates
from tests.llm.support import (
    CLASHING_COLUMNS,
    TEXT_SCHEMA,
    query_documents,
    table,
    make_text_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_rows

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def posts():
    """Return post bodies and the same bodies wrapped in a variable byline and page footer."""
    rng = random.Random(0)
    bodies = [
        ("Posted by {} {} {}\n\n" + "{} " * 30).format(*words(rng, 33))
        for _ in range(20)
    ]
    names = ["Ann", "Bob", "Cy", "Di"]
    topics = ["News", "Sport", "Art", "Film", "Food"]
    return bodies, [
        f"Posted by {names[n % 4]} in {topics[n % 5]}\n{body}\nPage {n} of  {7 * n}\r"
        for n, body in enumerate(bodies)
    ]


def test_variable_fields_become_wildcards(spark, posts):
    assert collect_rows(recurring_templates(make_text_df(spark, posts[1]))) == [
        ("Page <*> of <*>", 20),
        ("Posted by <*> in <*>", 20),
    ]


@pytest.mark.parametrize("keep_originals", [False, True])
def test_drops_only_recurring_lines(spark, posts, keep_originals):
    bodies, pages = posts
    story = "A story that was copied.\nIt went everywhere."
    copies = [f"{story}\nPage 1 of 1"] * 2 + [f"{story}\nvia {site}" for site in "abc"]
    cleaned = drop_recurring_lines(
        make_text_df(spark, pages + copies), keep_originals=keep_originals
    )
    assert collect_rows(cleaned) == [
        *((n, body, 5, 2) for n, body in enumerate(bodies)),
        *((n, story, 3, 1) if keep_originals else (n, "", 3, 3) for n in (20, 21)),
        *((n, f"via {site}", 3, 2) for n, site in enumerate("abc", 22)),
    ]


def test_handles_edge_case_rows(spark):
    unique_lines = [f"{n} {n}" for n in range(50_000)]
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, "footer"), (None, "footer\nmine")]
    rows += [(5, "again\nagain\nagain")] * 3 + [
        (6, "again\n"),
        (7, "\nfooter\n".join(unique_lines)),
    ]
    docs = with_clashing_columns(make_df(spark, f"{TEXT_SCHEMA}, n_lines STRING", rows))
    cleaned = drop_recurring_lines(docs, min_documents=3).toArrow()
    assert collect_rows(cleaned, "doc_id", "text", "n_lines", "n_dropped") == [
        *[
            (None, "mine", 2, 1),
            (1, None, 0, 0),
            (2, "", 1, 0),
            (3, " \n\n", 3, 0),
            (4, "", 1, 1),
        ],
        *[(5, "again\nagain\nagain", 3, 0)] * 3,
        *[(6, "again\n", 2, 0), (7, "\n".join(unique_lines), 99_999, 49_999)],
    ]
    assert set(collect_rows(cleaned, *CLASHING_COLUMNS)) == {tuple(CLASHING_COLUMNS)}


def test_handles_empty_input(spark):
    assert collect_rows(drop_recurring_lines(make_text_df(spark, []))) == []


def test_large_leaf_nodes_with_many_ties_match_reference_sql(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "b", "b", "é", "7", "x9"]
    lines = [" ".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(2000)]
    docs = make_text_df(
        spark, ["\n".join(lines[start : start + 5]) for start in range(0, 2000, 5)]
    )
    expected = query_documents(docs.toArrow(), statements.DEDUPLICATED_LINES)
    assert_same_rows(drop_recurring_lines(docs.repartition(7)), expected)


def test_deduplicated_lines_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(
        table(sample_dir, "documents"), statements.DEDUPLICATED_LINES
    )
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)
