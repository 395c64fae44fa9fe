"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no break and\x1cseparator\x85stay inside\x00words",
    "Ärger ÄRGER ärger İ ß 日本語のテキスト 🙂🙂 é",
    "it's we'll they've 'tis ''s  two  spaces \n\n lines\r\n12345 3.14 ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>c<|endoftext",
    "newer letters: a࢏b ՘'s 1\U00011de02",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = """bucket label digest n_shingles kept spans window size copies row ticket lot target
    weight count score good level stratum n_words n_tokens token_ids part rank shard floor payload
    content original _place _salt _slice position wave length terms counts key decoded""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return table(spark, "doc_id bigint, text string", rows)


def generate_random_text(chance: random.Random, n_words: int) -> str:
    """Generate a random word sequence that other calls are very unlikely to repeat."""
    return " ".join(
        "".join(chance.choices("abcdeéfghilmnorstu", k=chance.randint(2, 8)))
        for _ in range(n_words)
    )


def sentences(chance: random.Random, lines: int) -> str:
    """Generate random sentences that resemble prose, one per line."""
    return "\n".join(
        f"{generate_random_text(chance, chance.randint(5, 30)).capitalize()}."
        for _ in range(lines)
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` into words, treating None as empty."""
    return re.findall(WORD_PATTERN, text or "")


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by `doc_id`."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
