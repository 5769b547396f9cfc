"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns the same
columns; the last returns the token pieces and their places in sequences.
``run`` writes every stage's result below the shared checkpoint folder, so a
later stage starts from files rather than from what made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import chunk_dedup, decontamination, sequence_packing, simhash, toxicity
from stationcast.llm.batches import free_name, stored
from stationcast.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    score = free_name(docs, "score")
    return toxicity.score_toxicity(docs, model, score_column=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of shared passages; drop documents that were nothing else."""
    removed = free_name(docs, "removed_words")
    cut = chunk_dedup.remove_repeated_passages(docs, removed_column=removed)
    changed = F.col(removed) > 0
    return (cut.where(~changed | (F.length(F.trim("text")) > 0))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark text."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
