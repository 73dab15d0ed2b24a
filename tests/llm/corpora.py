"""Small synthetic test corpora, assertion helpers and reference implementations."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row doc node root size count found removed new_text lines tag part tie a.b".split()
)
LEXICON = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiou"
    for c in ("n", "ra", "sto", "lüm")
]


def generate_text(seed, words):
    return " ".join(random.Random(seed).choices(LEXICON, k=words))


def make_near_duplicate(text, seed, num_edits):
    """Return a near-duplicate of ``text`` with some words replaced, dropped or repeated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + 1] = rng.choice([[], [words[idx]] * 2, [rng.choice(LEXICON)]])
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\n"),
    (None, generate_text("no id", 30)),
    (None, None),
    (904, generate_text("twice", 30)),
    (904, generate_text("twice", 30)),
    (904, generate_text("same id", 30)),
    (905, LONG_TEXT),
    (906, "x" * 50_000),
    (-(2**63), "Ünï 😀 \x00 İ"),
    (2**63 - 1, "one"),
]


def create_corpus_df(spark, rows, partitions=3):
    """Create documents from ``(id, text[, lang[, source]])`` tuples, adding conflicting columns."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in rows
    ]
    table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def assert_columns_preserved(result, docs):
    assert result.columns == docs.columns
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def similar(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        threshold
    )


def brute_force_connected_components(sets, threshold):
    """Return the indices in each set's connected component, found by comparing all pairs."""
    components = [{idx} for idx in range(len(sets))]
    for i, j in combinations(range(len(sets)), 2):
        sizes = sorted([len(sets[i]), len(sets[j])])
        if 2 * sizes[0] >= sizes[1] and similar(sets[i], sets[j], threshold):
            merged = components[i] | components[j]
            for idx in merged:
                components[idx] = merged
    return components


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
