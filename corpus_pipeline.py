"""A pipeline that turns raw documents into tokens for training a language model.

Each stage takes the documents that the one before kept and has its result written as
Parquet, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterflow.llm.mixing import mix_sources
from clusterflow.llm.near_copies import near_copies
from clusterflow.llm.passages import remove_repeats, repeated_passages
from clusterflow.llm.pieces import PieceVocabulary, encode_texts
from clusterflow.llm.queries import PIECE_MODEL, text_quality
from clusterflow.llm.toxicity import fit_toxicity, without_toxic
from clusterflow.llm.words import word_count
from clusterflow.runtime import new_work_dir, save, small, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without toxic passages, as learned from all labels."""
    labels = table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return without_toxic(docs, fit_toxicity(docs, labels)).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    dropped = near_copies(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(small(dropped), "doc_id", "left_anti").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; ``n_chars`` follows the text."""
    left = remove_repeats(docs, repeated_passages(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the amounts of the mix: a row for each time that one is taken."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), text_quality().alias("weight"))
    taken = mix_sources(sized).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    return docs.join(taken, "doc_id").withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document."""
    vocabulary = PieceVocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encode_texts(docs, vocabulary)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("piece_tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``, writing each result in a folder of its own."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base_dir), os.path.join(folder, name))
    return docs
