"""Small corpora for operator tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key_hash",
    "key_id",
    "score",
    "spans",
    "kept",
    "host",
    "group",
    "start",
    "ids",
    "count",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "two words",
    "İstanbul K ẞ naïve é 漢字 😀😀   \x1c\x85 \x00 end",
    "it's  they'll 'd ''s\n\n 12 345 a1 <|endoftext|> #*$%&|<>   ",
    "same line\nsame line\n\nsame line\r\n",
)


def generate_text(seed: object, num_words: int, line_words: int = 12) -> str:
    """Generate lines of words from random syllables. Texts with different seeds share no long passages."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru sa té vö wi zu Bra dle".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, num_words, line_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with edge-case texts, a very long text, null and extreme ids, and duplicates."""
    return [
        *((9000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (9100, generate_text("long", 60_000), "odd"),
        (None, generate_text("nameless", 70), None),
        (None, None, None),
        (2**63 - 1, generate_text("greatest", 70), None),
        (-(2**63), generate_text("least", 70), "odd"),
        *[(9200, generate_text("repeated", 90), "odd")] * 3,
        (9200, generate_text("same id", 90), "odd"),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, adding ``n_chars`` and all ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else "host" for row in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    conflicting_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(
        num_partitions
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_columns_preserved(result_df: DataFrame, docs: DataFrame) -> None:
    assert result_df.dtypes == docs.dtypes
    assert all(
        tuple(row[name] for name in CONFLICTING_COLUMNS) == CONFLICTING_COLUMNS
        for row in result_df.collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
