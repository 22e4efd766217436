"""Synthetic text generators and DataFrame helpers for tests."""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ké di lo mu ne ra si tö vu ye za".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def edge_case_texts() -> list[str | None]:
    rng = Random(1)
    passage = random_words(rng, 60)
    long_passage = random_words(rng, 30_000)
    return [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        " o\tn e\n",
        "a b c\x85d\x1ce\0f",
        "ΟΔΟΣ İi é ﬁ 𝒜𝟘 👩‍🔬 漢字 \U00011f02 \U000323b0x",
        "it's  we'll<|endoftext|>\n <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext",
        "x" * 20_000,
        "again " * 700,
        "a line\r\n\nanother\n \na line\r\na line\n \n",
        " ".join(passage),
        "\t".join(passage),
        " ".join(
            random_words(rng, 5) + passage[:35] + random_words(rng, 5) + passage[26:]
        ),
        " ".join(long_passage),
        " ".join(apply_random_edits(rng, long_passage, 40)),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    texts = pa.array(list(texts), pa.string())
    doc_ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))


def index_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by `doc_id`, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


def write_corpus(
    output_dir: Path, texts: Mapping[int, str | None], labels: pa.Table
) -> str:
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(["test"] * len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts.values()], pa.int64()),
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)
