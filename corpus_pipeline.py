"""The training-data pipeline: clean, deduplicate and pack a corpus of documents.

Each stage takes the Spark session, the documents its predecessor kept and the
folder with the other tables.  :func:`run` writes each stage's result to the
shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontamination, langid, lines, packing, simhash
from reelhouse.llm.batches import sparing
from reelhouse.session import new_folder
from reelhouse.tables import read_table


@sparing
def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that the labelled ones among them teach."""
    return langid.keep_identified(docs, langid.learn_languages(docs))


@sparing
def repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out that many documents share; the last document with a line keeps it."""
    return lines.drop_repeated_lines(docs)


@sparing
def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


@sparing
def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take benchmark passages out of the texts, and documents that mostly consist of them."""
    return decontamination.remove_passages(docs, read_table(spark, root, "benchmark"))


@sparing
def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack their tokens into as few sequences as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack(packing.token_pieces(docs, tokenizer, with_ids=True))


STAGES = [
    ("language", language),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("packed", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
