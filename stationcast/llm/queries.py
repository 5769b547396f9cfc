"""The operators of this package applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet tables, and
returns the operator's result over the whole table. Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import (centroid_clustering, chunk_dedup, class_ngrams, decontamination, main_text,
                             packed_ids, paragraph_sketches, repeated_bytes, sequence_packing, simhash,
                             source_divergence, toxicity, vector_search)
from stationcast.llm.batches import text_rows
from stationcast.session import scratch_path
from stationcast.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text.
    Documents without an id belong to none."""
    of = F.crc32(F.col(doc_id).cast("string")) % folds
    return F.coalesce(of == fold, F.lit(False))


def class_ngram_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is held out of training."""
    docs = _table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    model = class_ngrams.fit_class_model(text_rows(docs.where(~held_out)))
    return class_ngrams.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return sequence_packing.pack_documents(_table(spark, base_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold the text of a benchmark item, with its coverage."""
    return decontamination.benchmark_matches(_table(spark, base_dir, "documents"),
                                             _table(spark, base_dir, "benchmark"))


def repeated_byte_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice."""
    return repeated_bytes.kept_digests(
        repeated_bytes.cut_repeated_bytes(_table(spark, base_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without later copies of passages that others hold too."""
    return chunk_dedup.remove_repeated_passages(_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = _table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, base_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth vector."""
    vectors = vector_search.scaled_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.top_inner_products(vectors, lambda vec_id: vec_id % 20 == 0, k=20)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_main_text(pages))


def packed_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids in packed blocks, and read each back."""
    path = scratch_path(spark, "token-ids")
    packed_ids.write_packed(_table(spark, base_dir, "documents"), path)
    return packed_ids.document_ids_digest(packed_ids.read_packed(spark, path))


def edited_text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return paragraph_sketches.compare_with_edits(_table(spark, base_dir, "documents"))


def source_word_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words differ from the other sources' and the language's."""
    return source_divergence.source_divergence(_table(spark, base_dir, "documents"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster among eight, with its distance to the centroid."""
    return centroid_clustering.cluster_vectors(_table(spark, base_dir, "embeddings"))
