"""Test corpus helpers. All text is synthetic, generated from random syllables."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

SYLLABLES = {
    "north": "ka ki ku sk rt öl än vi ja ho".split(),
    "south": "la mo ne ri ci ón es ba de que".split(),
    "west": "th er wh ou ing ed sh ly of ea".split(),
}

# Column names that operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = "id size key row score count weight anchor copies shard slot cell component_id".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "A a",
    "\x00 \x00\x00",
    "12 + 3",
    "Ünï cödé 😀 É é",
]


def generate_text(rng: random.Random, num_words: int, language: str = "west") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            generate_text(rng, 1)
        ] * rng.randint(0, 1)
    return " ".join(words)


def reference_tokenize(text: str | None) -> list[str]:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lowercase_table))


def create_df(spark, schema: pa.Schema, rows):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def index_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(node_ids, edges):
    component_ids = {node: node for node in node_ids}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if component_ids[left] != component_ids[right]:
                component_ids[left] = component_ids[right] = min(
                    component_ids[left], component_ids[right]
                )
                changed = True
    return component_ids
