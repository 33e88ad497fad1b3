"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va ñe zö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "...!?",
    "\x00\x1c\x85\xa0 　",
    "  it's 'S 12345 ▁x▁ <s></s><unk> \r\n}\r\n   ",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext",
    "ΟΔΟΣ İstanbul Straße é ﬁn 漢字かな 😀👩‍🔬 ᲐꟀ\U00011935\U00011930 \U0010ffff",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` words, about 30% of which are English stop words."""
    stop_words = ("the", "of", "and", "to", "a", "in", "is")
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in random_words(rng, count)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(
            rng, rng.randint(len(words) < 3, 1)
        )
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = """
        content copies count label length line_hash node offset owner payload places position rank rate root row
        size text_hash times tokens toxic vector `odd.name`
    """
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names.split()), "map(1, 2) AS stretch"
    )


def reference_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
