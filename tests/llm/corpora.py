"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\n",
    "one",
    "it's we'll they'RE I'v 'tis ''s !'s 'r",
    "naïve café 日本語のテキスト 🙂🙃 ﷽ é    x　y \x00\x1c\x85",
    "before <|endoftext|> after  <|endoftext|><|endoftext <|<|endoftext|>",
    "12345678901234567890 3.14 1st",
    "a" * 5000,
    "ab " * 3000,
    " " * 700 + "x" + "\n" * 300,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "block",
    "kept",
    "spans",
    "shard",
    "slot",
    "before",
    "given",
    "length",
    "ids",
    "toxic",
    "quality",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi ne ru ta vo zé shi un bar öl pe dy gra xo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1) + "q"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS``. Ids are sequential unless ``ids`` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    )
    return docs_df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(2)


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
