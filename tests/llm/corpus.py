"""Small test corpora and assertion helpers. All text is synthetic."""

import random

import duckdb

from canvass.sources.stores import create_small_dataframe
from tests.support.compare import assert_same_rows

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    identity key size count score leaks ids verdict node bucket page kept digest payload origin
    findings licenses _identity0 _rank0 _leaks0 _salt odd.name
""".split()


def random_text(seed, num_words, vocabulary=5_000):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_deleted] = [f"x{rng.randrange(10**9)}"] * num_inserted
    return " ".join(words)


LONG_TEXT = "\n".join(random_text(line, 40) for line in range(12_000))

EDGE_CASE_ROWS = [
    (7, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (None, "A row without any id at all"),
    (None, "a row  without any id at all"),
    (None, None),
    (11, "A row without any id at all"),
    (5, "A row that comes twice over"),
    (5, "A row that comes twice over"),
    (6, "One id for this first text"),
    (6, "and for this second one too"),
    (
        -(2**63),
        "Émile\N{NO-BREAK SPACE}📣 中文 İ ſ \0 e\N{COMBINING ACUTE ACCENT} \x1c\x85 it's",
    ),
    (2**63 - 1, LONG_TEXT),
    (9, "z" * 50_000),
]


def make_documents(spark, rows):
    """Build a multi-partition DataFrame of `(doc_id, text)` rows plus CONFLICTING_COLUMNS."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def id_order(doc_id):
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


def assert_retained_rows(filtered_df, expected_rows):
    """Assert that a filter retained exactly the expected rows, with all columns unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows]
    )


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame's columns, types and rows match a DuckDB query on the corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
