"""One job per text operator, each a function of (spark, root) over the whole table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.contamination import contamination_report
from tidemark.llm.main_text import main_text
from tidemark.llm.packing import pack_documents
from tidemark.llm.private_data import private_data_report
from tidemark.llm.quality import corpus_quality
from tidemark.llm.repeated_lines import drop_repeated_lines
from tidemark.llm.similar_texts import similar_texts
from tidemark.llm.token_counts import token_count
from tidemark.llm.toxicity import fit_toxicity, labelled_texts, toxicity_score
from tidemark.llm.whitening import fixed_point, whitened_vectors
from tidemark.llm.windows import pack_in_order
from tidemark.sources.tables import table_path

TOKENIZER_FILE = "piece_bpe_32k.model"
#: Documents with more tokens than this do not fit one context.
TOKEN_LIMIT = 4096
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
#: The token after each document in training sequences.
END_TOKEN = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page: page_id, url, text and its length n_chars."""
    rows = _table(spark, root, "pages").select("page_id", "url", main_text("html").alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return private_data_report(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with later copies of long repeated passages cut out."""
    return drop_repeated_lines(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_texts(_table(spark, root, "documents"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted.

    The model learns from labels of documents that are not held out; a fifth is, by
    the checksum of its id.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(labelled_texts(documents, _table(spark, root, "labels").where(~held_out)))
    rows = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document: doc_id, n_bytes, n_tokens and over_limit.

    The tokenizer's folder is ``tokenizer_dir``, or else the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    rows = _table(spark, root, "documents").select("doc_id", n_bytes.alias("n_bytes"), token_count("text", path).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    return documents.select("doc_id", corpus_quality(documents).alias("q")).select("doc_id", "q.*")


def document_windows(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as training sequences in reading order, one row for each piece, with a checksum of its token ids.

    The tokenizer's folder is ``tokenizer_dir``, or else the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    pieces = pack_in_order(_table(spark, root, "documents"), path, END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first whitened components of all embeddings, on a grid of 1/64 around a shifted origin."""
    vectors = _table(spark, root, "embeddings").select("vec_id", fixed_point("embedding", scale=64, shift=1_000_000).alias("vector"))
    return whitened_vectors(vectors)
