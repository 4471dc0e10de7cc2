"""Small corpora for testing the text operators. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import LongType, StringType

from orderstrata.schemas import record
from tests.support import create_dataframe

DOCUMENT_SCHEMA = record(
    doc_id=LongType(), text=StringType(), lang=StringType(), source=StringType()
)

SYLLABLES = {
    "north": ["kra", "sko", "tjur", "vik", "ny", "holm", "ær", "bj"],
    "south": ["la", "mio", "pe", "zza", "cci", "ento", "dà", "gli"],
    "east": ["жа", "ми", "сто", "вол", "ка", "ру", "нь", "де"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "score",
        "row",
        "count",
        "fingerprint",
        "first",
        "text_hash",
        "locator",
        "label",
        "lines",
    ),
    *(
        "bucket",
        "rank",
        "share",
        "kept",
        "content",
        "part",
        "_salt",
        "_right_doc_id",
        "_metadata",
    ),
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


LONG_TEXT = "\n".join(generate_text(seed, 12) + "." for seed in range(1000, 7000))

# Nulls, empty and long texts, a duplicate row, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 + 7 = 19!"),
    (5, LONG_TEXT),
    (6, generate_text(6, 30)),
    (6, generate_text(6, 30)),
    (7, generate_text(7, 30)),
    (7, generate_text(8, 30)),
    (None, generate_text(9, 30)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted values are null."""
    return create_dataframe(
        spark,
        (dict(zip(DOCUMENT_SCHEMA.fieldNames(), row)) for row in rows),
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"tags.all": create_map(lit("kind"), lit("test"))}
    )


def ids(rows: DataFrame | Iterable[tuple]) -> list[int | None]:
    """Return the sorted document IDs, including duplicates, with nulls last."""
    rows = rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
    return sorted((row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id))
