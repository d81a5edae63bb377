"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes what the stage before it kept, written as Parquet, and its
decisions take effect:

1. documents of poor quality go;
2. boilerplate lines go from the texts;
3. one document of each group of near duplicates stays;
4. documents that hold a benchmark item go;
5. the rest is packed into training sequences of 2048 tokens.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import decontamination, line_templates, near_duplicates, quality
from rankflow.llm.queries import packed_pieces
from rankflow.llm.tables import read, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, accepts."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    examples = quality.with_statistics(docs).join(labels, "doc_id")
    return quality.keep_good(docs, quality.fit(examples))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; ``n_chars`` follows the text."""
    cleaned = line_templates.drop_recurring_lines(docs.drop("n_chars"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all remaining documents' pieces in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
