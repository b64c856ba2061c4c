"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul  no-break space \x00 nul \x1f \x85 😀 漢字",
    "x" * 50_000,
]


def make_df(spark, schema, rows, partitions=3):
    """Build a repartitioned DataFrame from ``rows``, filling missing trailing values with null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_df(spark, rows, partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, rows, partitions)


def make_vectors_df(spark, rows, partitions=3):
    return make_df(spark, VECTOR_SCHEMA, rows, partitions)


def random_text(seed, num_words, vocab_size=5000):
    """Generate a text of random words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def reference_components(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
