"""Synthetic text and DataFrame helpers for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa re si to vu wa xe yo zu é ñ".split()

# Names the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "n",
        "id",
        "document",
        "_document",
        "_found",
        "_cut",
        "_plan",
        "_hot",
        "_salt",
    ),
    *(
        "row",
        "position",
        "lane",
        "draw",
        "digest",
        "words",
        "block",
        "first",
        "_sought",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Größe ÉCOLE 東京 🙂 a b", "x" * 5000]


def generate_text(seed, num_words):
    """Generate `num_words` synthetic words. Short words recur far more often than long ones."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark, schema_ddl, rows):
    """Create a DataFrame from tuples via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def create_docs_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMN_NAMES})


def records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_id(df, id_col="doc_id"):
    """Collect rows as dicts keyed by `id_col`, asserting that its values are unique."""
    rows = records(df)
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_conflicting_columns_unchanged(rows):
    assert all(
        row[name] == "untouched" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
