"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zé ñu".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count rank row words lines kept verdict content score hub bucket component_id n_words deleted place
    start length piece offset sequence_id spans weight item_id overlap label template gram host path rule key
""".split()


def generate_words(word_count: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(word_count)]


def generate_text(word_count: int, seed: int, line_words: int = 24) -> str:
    """Generate eight-word sentences, wrapped at ``line_words`` words per line."""
    words = generate_words(word_count, seed)
    words = [
        word.capitalize() if i % 8 == 0 else word + "." * (i % 8 == 7)
        for i, word in enumerate(words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, word_count, line_words)
    )


def junk(word_count: int, seed: int) -> str:
    """Generate low-quality text using one of four corruptions, selected by ``seed``."""
    text = generate_text(word_count, seed)
    corruptions = (
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        " | ".join(word for word in text.split(" ") if len(word) > 4),
        " ".join(generate_words(1, seed) * word_count),
    )
    return corruptions[seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(spark: SparkSession, rows: dict | list[tuple]) -> DataFrame:
    """Create a three-partition corpus DataFrame from document IDs and texts."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


EDGE_CASE_TEXTS = {
    -(2**62): generate_text(60, seed=901),
    9001: None,
    9002: "",
    9003: " \t\r\n\v\f\n",
    9004: "x",
    9005: "\n\nÀ b   語 😀\x00 \x1f end\r\n",
    9006: "w" * 20_000,
    9007: generate_text(100_000, seed=902),
    9008: "z " + generate_text(70, seed=903),
    2**62: generate_text(60, seed=901),
}


def create_edge_case_corpus(
    spark: SparkSession, texts: dict[int, str]
) -> tuple[DataFrame, dict[int, str]]:
    """Create a corpus from ``texts`` plus edge-case rows and conflicting columns.

    Return the DataFrame and the expected text for each document ID after the corpus rules are applied.
    """
    all_texts = texts | EDGE_CASE_TEXTS
    ignored_rows = [
        (None, generate_text(60, seed=901)),
        (None, None),
        (9008, EDGE_CASE_TEXTS[9008]),
        (9008, "a lesser"),
        (9008, None),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*all_texts.items(), *ignored_rows])
    )
    return docs, {doc_id: text or "" for doc_id, text in sorted(all_texts.items())}


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
