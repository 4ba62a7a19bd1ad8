"""Small test corpora and related helpers. All text in this module is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two  WORDS\n",
    "ÉCOLE İstanbul ΟΔΟΣ straße é  no break\u0085next \u001f",
    "\x00nul\x00\x00 🚌🚋 汉字没有空格 \U0001f9d1‍\U0001f527",
    "a" * 700,
    "la " * 300,
    "it's they'RE we'll 'tis ''s !'s 'r 'v'l'x 12345 ½ a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> \n\n x \n",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    spans start end length count rank part ids words hash fingerprint component_id root row source_row score cell
    n_words n_hit place kept bucket segment content passage
""".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame via Arrow so that reading it does not start a Python worker."""
    pa_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
    return df.repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    syllables = ["ka", "lo", "mi", "né", "ru", "sa", "te", "vo", "ür", "an"]
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )


def generate_overlapping_texts(seed: int, count: int = 60) -> list[str | None]:
    """Generate texts mixing random words with excerpts of shared passages (one very common), plus exact duplicates."""
    rng = random.Random(seed)
    passages = [generate_text(rng, 90) for _ in range(5)]

    def sample_excerpt() -> str:
        start = rng.randrange(200)
        return rng.choice(passages)[start : start + rng.randrange(60, 500)]

    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            [
                generate_text(rng, 9),
                passages[0][:160],
                generate_text(rng, 20),
                sample_excerpt(),
                sample_excerpt(),
            ]
        )
        for _ in range(count)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *texts[:4],
        texts[0],
        generate_text(rng, 400, vocabulary=2),
        generate_text(rng, 120),
    ]


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def expand_spans(spans: list[dict]) -> list[int]:
    assert all(
        left["end"] < right["start"] for left, right in zip(spans, spans[1:])
    ), "spans must be maximal"
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]
