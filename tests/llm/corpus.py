"""Helpers for building small test corpora. All texts in this directory are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "one two \x1c three\x85",
    "ÉTÉ été İß ǅ ΟΔΟΣ 📱 漢字, é ́x",
    "\x00 \\ <|endoftext|> <|ENDOFTEXT|> it's a.'s b,. 1.5,2",
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *"data document other bucket count score lang_pred spans n_words size row times".split(),
    *"words band place host cohort segment turns kept text_hash tiebreak _salt".split(),
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def words(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with random words."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = prose(rng, 1)
    return " ".join(tokens)
