"""The corpus operations applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import (
    decontamination, fingerprints, licenses, line_templates, near_duplicates, packing, passages, quality,
    sentence_pieces, sharding, source_divergence, toxicity, vector_codes,
)
from rankflow.llm.tables import read, written


def _fold(folds: int):
    """Fold of a document, from its id alone, so that it never depends on the text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third of all documents whose labels weren't used.
    """
    rows = written(quality.with_statistics(read(spark, data_dir, "documents")), "quality")
    rows = rows.withColumn("held_out", _fold(3) == 1)
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(rows.filter(~F.col("held_out")).join(labels, "doc_id"))
    return quality.score(rows, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    cleaned = line_templates.drop_recurring_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates (five-word shingles, similarity 0.75)."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that holds a benchmark item, exact or slightly edited."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens.

    ``vocabulary`` is a byte-level BPE file, ``byte_bpe_50k.json`` in the
    folder ``TOKENIZER_DIR`` by default.  ``ids_crc32`` is the checksum of a
    piece's ids.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, vocabulary).select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.pack(written(pieces, "packing"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few training sequences as best-fit decreasing needs."""
    return packed_pieces(read(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, held against edited copies and the next document."""
    return fingerprints.compare_with_edits(read(spark, data_dir, "documents"))


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    placed = sharding.contiguous_shards(read(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and the places of the three base phrases."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    starts = F.transform(F.filter("found", lambda n: n["base"]), lambda n: n["start"].cast("long"))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.filter("found", lambda n: n["base"])).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter of all documents whose labels weren't used.
    A document counts as toxic from a score of 0.3.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(_fold(4) != 2)
    network = toxicity.fit(*toxicity.sample(docs, labels))
    return toxicity.score(docs, network).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 40 words or more that another document has as well, small edits included."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of a language differ most, and the terms that each uses more than the others."""
    return source_divergence.source_divergence(read(spark, data_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_and_decode(read(spark, data_dir, "documents"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, each with its error and the summed error of its label."""
    coded, books = vector_codes.compress(read(spark, data_dir, "embeddings"), keep=("label",))
    coded = written(coded, "vector-codes")
    numbers = ",".join(map(str, books.entries.ravel().tolist())) if books else ""
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
