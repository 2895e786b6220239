"""Entry points of the text and embedding operators: ``job(spark, folder) -> DataFrame``.

The folder holds the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import centroids, class_model, languages, licenses, mixing, packing, pieces, quality, simhash, vectors

#: File name of the byte-pair model in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"
#: File name of the byte-pair ranks in the tokenizer folder.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
_LANGUAGE_FOLDS = 4
_LANGUAGE_HELD_OUT = 2
_MODEL_FOLDS = 5
_MODEL_HELD_OUT = 1


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(id_column: str, folds: int):
    """The fold of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, by cyclic weights 1, 2 and 3."""
    sized = mixing.mix_sizes(_documents(spark, root))
    plan = mixing.plan_mix(sized, mixing.cyclic_weights(sized))
    return mixing.with_copies(sized, plan, id_column="id").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    groups = simhash.near_duplicates(_documents(spark, root))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out fold."""
    docs = _documents(spark, root)
    held_out = fold("doc_id", _LANGUAGE_FOLDS) == _LANGUAGE_HELD_OUT
    prototypes = languages.learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def piece_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = pieces.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    encoded = _documents(spark, root).select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(pieces.decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, from labelled ones and from the rates of its source and language."""
    docs = _documents(spark, root)
    model = quality.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (quality.with_quality(docs, model).select("doc_id", "source", "lang", "evidence", "site_rate", "quality")
            .withColumn("accepted", F.col("quality") >= quality.ACCEPTED))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every license statement in every document."""
    return licenses.scan_licenses(_documents(spark, root))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learnt from those outside the held-out fold."""
    docs = _documents(spark, root)
    held_out = fold("doc_id", _MODEL_FOLDS) == _MODEL_HELD_OUT
    model = class_model.learn_classes(docs.where(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its final centroid."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's ids lie in the training sequences, with a checksum of each piece."""
    ranks = pieces.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    packed = packing.pack_documents(_documents(spark, root), ranks)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
