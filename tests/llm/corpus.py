"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = """
    row score threshold language rejected digest place keep_id origin ticket copies size block
    root component_id signature ids start offset codes ends term weight kind value notices host
""".split()
_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed, length):
    """Return a list of random words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioubdgklmnprst", k=5)) for _ in range(length)]


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and long texts, ties, and duplicate rows and ids."""
    duplicate_text = " ".join(generate_words("twin", 60))
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "en", None),
        (4, "Ünï 😀 İx\u00a0Y <|endoftext|>", "de", "books"),
        (5, "ünï 😀 İX\u00a0y <|endoftext|>", "de", "books"),
        (6, " ".join(generate_words("long", 30_000)), "en", "books"),
        (7, duplicate_text, "en", "web"),
        (7, duplicate_text, "en", "web"),
        (8, duplicate_text.upper(), "fr", ""),
        (9, "one", "en", "web"),
        (9, "two words", "en", "web"),
        (None, "a row without an id", "en", "web"),
        (None, None, None, None),
        (-(2**63), "lowest", "en", "web"),
        (2**63 - 1, "highest", "en", "web"),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    """Pad rows to the four-column schema, adding columns with conflicting or special names."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    extra_columns = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS] + [
        "map('a', 1) AS `odd. name`"
    ]
    return (
        create_df(spark, DOCS_SCHEMA, padded_rows)
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(df))
