"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, stored as a file or as a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text of a document; a missing text counts as an empty one."""
    return F.coalesce(docs["text"], F.lit(""))


def n_words(text: Column) -> Column:
    """The number of words in a text, as a long."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Working column names that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found
