"""Prepares the ``documents`` table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and all but the last
return the same columns. ``run`` writes every stage's result as Parquet to the
session's checkpoint location and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import jobs, languages, mixing, pieces, quality, simhash
from scorebook.llm.stored import stored


#: The columns of documents that stages read or fill.
_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """The documents with every further column under a name that no stage uses for its own results."""
    return docs.toDF(*[c if c in _COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, judged by a classifier and the rate of their source and language.

    Null and empty texts go. Without usable labels every text with words stays.
    """
    model = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own = _apart(docs)
    return quality.with_quality(own, model).where(F.col("quality") >= quality.ACCEPTED).select(*own.columns).toDF(*docs.columns)


def documents_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, and name the language where it was missing.

    Languages are learnt from the documents that name theirs. If none does, nothing
    can be told apart and every document stays. A text in a language that no
    document names stays too, under the most similar one if its own is missing.
    """
    prototypes = languages.learn_prototypes(docs)
    if not prototypes:
        return docs
    own = _apart(docs)
    found = own.withColumn("found", languages.identify_language(F.col("text"), prototypes))
    lang = F.coalesce("lang", "found.lang").alias("lang")
    return found.where(F.col("found.lang") != languages.UNKNOWN).select(*[lang if c == "lang" else F.col(c) for c in own.columns]).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def balanced_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, leaving some out and repeating others up to three times."""
    sized = mixing.mix_sizes(docs)
    return mixing.mixed_documents(docs, mixing.plan_mix(sized, mixing.cyclic_weights(sized)))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, and whether they decode to the same text. Null texts count as empty."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL))
    encoded = docs.select("doc_id", "lang", "source", "text", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    same = pieces.decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("decodes_to_text"))


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_a_language),
    ("near_duplicates", distinct_documents),
    ("mix", balanced_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the folder's ``documents`` and ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
