"""From raw documents to token ids for training, in five stages.

Low-quality documents go, then exact and near copies; the rest is mixed to
the target weights of its sources and encoded. Every stage is written as a
table of its own, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.llm.bloom import without_ids
from loganomaly.llm.bpe import encode_documents
from loganomaly.llm.compression import Constant
from loganomaly.llm.exact_dedup import drop_copies
from loganomaly.llm.frames import read_table
from loganomaly.llm.minhash import near_duplicates
from loganomaly.llm.mixing import mixed_documents
from loganomaly.llm.pieces import read_tokenizer, tokenizer_path
from loganomaly.llm.quality import fit_quality, quality_score
from loganomaly.session import materialize

log = logging.getLogger("loganomaly")

#: Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels accepts; all of them if the labels cannot train one."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    if isinstance(model.curve, Constant):
        log.warning("No quality classifier: the labels of these documents do not show both classes. All documents are kept.")
        return docs
    return docs.where(quality_score(model)("text") >= LEAST_QUALITY)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped_id"))
    return without_ids(docs, materialize(dropped, "near-copies"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and in the order, that the training mix reads them."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their whole texts."""
    return encode_documents(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
