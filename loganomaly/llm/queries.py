"""The corpus operators applied to the whole tables of one folder.

Each function takes (spark, folder) and returns one row per document or
vector, with digests of what the operator made of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loganomaly.llm import exact_dedup
from loganomaly.llm.alignment import align_tokens
from loganomaly.llm.bpe import round_trip_digests
from loganomaly.llm.collocations import collocations
from loganomaly.llm.frames import read_table
from loganomaly.llm.hosts import judge_pages
from loganomaly.llm.minhash import near_duplicates
from loganomaly.llm.mixing import in_training_order, plan_mix
from loganomaly.llm.pieces import read_tokenizer, tokenizer_path
from loganomaly.llm.quality import fit_quality, quality_score
from loganomaly.llm.repeats import cut_repeats
from loganomaly.llm.sharding import assign_shards
from loganomaly.llm.token_files import ids_crc32, read_token_files, write_token_files
from loganomaly.llm.toxicity import fit_toxicity, toxicity_score
from loganomaly.llm.vectors import near_vectors
from loganomaly.session import work_dir

#: Hosts and paths whose pages are taken or left out whatever links say.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id written as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    marked = exact_dedup.mark_copies(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the fold that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    score = quality_score(fit_quality(docs, read_table(spark, folder, "labels"), ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fold that is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(5) == 0
    score = toxicity_score(fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document, in training order."""
    planned = in_training_order(plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")))
    return planned.select("doc_id", "size", "source_size", "target", "taken", "positions")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the byte-level BPE ids of every text and of the text they decode to."""
    definition = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    return round_trip_digests(read_table(spark, folder, "documents"), definition)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in files of token ids, and a checksum of the ids read back."""
    path = work_dir(spark, "token-files")
    definition = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    write_token_files(read_table(spark, folder, "documents"), path, definition, end_id=2, folds=True)
    return read_token_files(spark, path, "ids_crc32", "long", ids_crc32)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal size, with equal texts in one shard."""
    docs = read_table(spark, folder, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return assign_shards(docs.select("doc_id", "text", checksum.alias("text_crc32")), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=2, threshold=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without strings of 100 bytes that occurred earlier."""
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9 to one another."""
    return near_vectors(read_table(spark, folder, "embeddings"), 0.9)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by rules on their addresses and by the links between hosts."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def word_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(read_table(spark, folder, "documents"))


def token_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model lie over each other in every document."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokens(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_path("byte_bpe_50k.json")), model)
