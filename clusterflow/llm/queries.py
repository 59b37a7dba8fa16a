"""Jobs over the tables of a base folder: one function ``(spark, base_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterflow.llm.html_text import page_texts
from clusterflow.llm.licences import scan_licences
from clusterflow.llm.mixing import mix_sources
from clusterflow.llm.near_copies import near_copies
from clusterflow.llm.near_vectors import near_vectors
from clusterflow.llm.packing import pack_documents
from clusterflow.llm.passages import kept_digests, repeated_passages
from clusterflow.llm.pieces import PieceVocabulary, encode_texts
from clusterflow.llm.quality_model import quality_scores
from clusterflow.llm.quality_rules import quality_rules
from clusterflow.llm.search import search_documents
from clusterflow.llm.toxicity import fit_toxicity, score_toxicity
from clusterflow.llm.words import word_count
from clusterflow.runtime import table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
# The id that ends every packed document.
END_OF_DOCUMENT = 2


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules(table(spark, base_dir, "documents"))


def page_visible_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return page_texts(table(spark, base_dir, "pages"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that an earlier one holds in a passage of 50 words or more."""
    docs = table(spark, base_dir, "documents")
    return kept_digests(docs, repeated_passages(docs))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80% or more."""
    return near_copies(table(spark, base_dir, "documents"), length=2)


def vector_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    vectors = table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return near_vectors(vectors).withColumnRenamed("id", "vec_id")


def text_quality() -> Column:
    """Weight of a document in sampling: its share of letters among all characters, 0.1 at least.

    An empty or null text has the least weight.
    """
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return F.greatest(letters / F.greatest(F.length("text"), F.lit(1)), F.lit(0.1))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    docs = table(spark, base_dir, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), text_quality().alias("weight"))
    return mix_sources(sized)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, with a check that they decode to its text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(table(spark, base_dir, "documents"), PieceVocabulary.load(os.path.join(folder, PIECE_MODEL)))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the labels is held out."""
    labels = table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(table(spark, base_dir, "documents"), labels.filter(_fold("doc_id", 5) != 0))
    return scores.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence that every document is, or that its lines name."""
    return scan_licences(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned toxicity of every document; a third of the labels is held out."""
    docs = table(spark, base_dir, "documents")
    labels = table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(_fold("doc_id", 3) != 1)))
    return scores.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "passages")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_packing(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(table(spark, base_dir, "documents"), os.path.join(folder, WORD_MODEL), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )
