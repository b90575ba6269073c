"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key digest kept score start end count row weight budget domain epoch n_tokens ids lines "
    "offset kind value toxic class_id component_id refers_to payload scope _salt a.b"
).split()


def make_dataframe(spark, rows, columns=DOCUMENT_COLUMNS):
    """Build a DataFrame from tuples, padding short rows with nulls and adding `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["clash"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def random_words(seed, n_words, vocabulary=5000):
    """Return a list of `n_words` random words."""
    rng = random.Random(seed)
    return [number_to_word(rng.randrange(vocabulary)) for _ in range(n_words)]


def number_to_word(number):
    """Encode a number as a pronounceable, letters-only word."""
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(number)
    )


def with_edge_case_rows(texts):
    """Return `(doc_id, text)` rows for `texts`, plus blank, null-text, null-ID and duplicate rows."""
    rows = list(enumerate(texts))
    edge_cases = [
        (-1, ""),
        (-2, None),
        (-3, " \t\n"),
        (None, texts[0]),
        (1 << 40, texts[0]),
    ]
    return [*rows, *edge_cases, rows[0], rows[0], (1, None), (1, "")]


def texts_by_id(rows):
    """Map each non-null ID to its canonical (lexicographically greatest) text, ordered by ID."""
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    )
    return dict(sorted_docs)


def connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
