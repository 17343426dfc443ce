"""Small test inputs for the text operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "key",
    "hash",
    "word",
    "words",
    "ids",
    "score",
    "features",
    "fingerprint",
    "group",
    "bucket",
    "block",
    "position",
    "lines",
    "dropped",
    "node",
    "depth",
    "count",
    "draw",
    "vector",
    "odd.name",
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po de fu ba zo"
) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "  Leading AND trailing \n",
    "Ünïcödé İ ß ǅ no-break separator\u0085next\x1cfile",
    "日本語のテキスト。中文，没有空格 😀👩‍👩‍👧 \U0001e4d0\U00031350",
    "nul\x00byte and back\\slash\r\nwindows line\r\n",
    "1234 5678 !!! ???",
    "x" * 20_000,
    generate_text(0, 60_000),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame of up to three partitions from (id, text) pairs or texts indexed from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a duplicate id and null ids."""
    duplicate = (50, generate_text(50, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        (50, generate_text(51, 30)),
        (None, generate_text(52, 30)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))
