"""From raw documents to packed training sequences.

Each stage takes all that its predecessor kept; all but the last return the
columns of the documents table.  Between stages the rows are written and read
back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import contamination, languages, near_duplicates, packing, quality
from corate.session import materialized

#: Words of a shingle when near duplicates are compared.
SHINGLE_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labels table."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.scorer(model)(F.col("text")) >= quality.ACCEPT_SCORE)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus' languages; texts without letters or unlike every profile go."""
    found = languages.identifier(languages.profiles(docs))(F.col("text"))
    return docs.where((found["lang_pred"] != languages.UNKNOWN) & (found["score"] >= languages.LEAST_SCORE))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not among ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id."""
    return _without(docs, near_duplicates.near_duplicate_classes(docs, size=SHINGLE_WORDS).where(~F.col("kept")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, contamination.with_verdict(found).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
