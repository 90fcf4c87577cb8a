"""JSON Lines: parsing raw lines, reading landed folders, writing class folders.

Raw lines are parsed with an explicit all-text schema, never inferred. A
line that is not one complete JSON object is kept as a row marked
``broken`` with every field null, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loganomaly.functions.parsing import label_value
from loganomaly.schemas import RAW_FIELDS, RAW_JSON_SCHEMA
from loganomaly.session import open_writers

# Strict JSON except for the NaN and Infinity number tokens the feed carries;
# single-quoted strings, comments and unquoted names make a line broken.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
}

# A line is parsed as the only element of a JSON array: a second object or
# any trailing text then breaks the array, so exactly one complete object
# parses and nothing else does.
_LINE_AS_ARRAY = T.ArrayType(RAW_JSON_SCHEMA)

# A non-numeric number token (NaN, Infinity) read into a text field comes back
# quoted; unquote it so the text reads back as the same number.
_QUOTED_SPECIAL_NUMBER = r'^"([+-]?(NaN|Infinity|INF))"$'


def _number_text(c: Column) -> Column:
    # Only a value starting with a quote can need it; the check is cheap.
    return F.when(c.startswith('"'), F.regexp_replace(c, _QUOTED_SPECIAL_NUMBER, "$1")).otherwise(c)


# White space around a line: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITE = " \t\n\u000b\f\r"


def is_blank(line: Column) -> Column:
    """Empty or only white space."""
    return F.trim(line, F.lit(_WHITE)) == F.lit("")


def parse_json_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One raw record per non-blank line: ``*keep, timestamp … label, broken``.

    Values are the text of each key (JSON strings decoded, numbers as their
    text); a missing key or JSON null gives null; ``label`` is an integer. A
    line that is not exactly one JSON object (malformed, truncated, an array,
    plain text, two objects, or text after the object) is ``broken`` with all
    fields null. Works on batch and streaming frames alike.
    """
    line = F.col(line_col)
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), _LINE_AS_ARRAY, JSON_OPTIONS)
    closed = F.rtrim(line, F.lit(_WHITE)).endswith("}")
    with_parsed = lines.where(~is_blank(line)).select(*keep, parsed.alias("_a"), closed.alias("_closed"))
    arr = F.col("_a")
    record = F.get(arr, 0)
    ok = arr.isNotNull() & (F.size(arr) == 1) & record.isNotNull() & F.col("_closed")
    broken = ~F.coalesce(ok, F.lit(False))

    def field(name: str) -> Column:
        value = record[name]
        value = label_value(value) if name == "label" else _number_text(value)
        return F.when(~broken, value).alias(name)

    return with_parsed.select(*keep, *[field(c) for c in RAW_FIELDS], broken.alias("broken"))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw records of a landed folder of JSON Lines files, with the explicit text schema.

    The folder is read as text and every line parsed as in
    ``parse_json_lines``: broken lines give rows with null fields (dropped
    later by the time check); blank lines give none. Raises when the folder
    is missing.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    return parse_json_lines(text).drop("broken")


def write_class_folders(records: DataFrame, root: str) -> None:
    """Write records as JSON Lines under ``root/date=…/kind=normal|anomaly|unknown``.

    ``records`` has ``batch_date`` and the seven raw fields. The six text
    fields are written as JSON strings and ``label`` as a number. The dates
    present are replaced as a whole: a class folder of theirs that has no rows
    any more is emptied. Other dates stay as they are.
    """
    kind = (
        F.when(F.col("label") == 0, F.lit("normal"))
        .when(F.col("label") == 1, F.lit("anomaly"))
        .otherwise(F.lit("unknown"))
    )
    out = records.select(
        F.col("batch_date").alias("date"),
        kind.alias("kind"),
        *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS if c != "label"],
        F.col("label").cast("bigint").alias("label"),
    )
    with open_writers(records.sparkSession):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("lineSep", "\n")
            .partitionBy("date", "kind")
            .json(root)
        )
    # Folders of the store by name only; no file is opened.
    date_of, kind_of = (F.regexp_extract("path", r"/date=([^/]+)/kind=([^/]+)/[^/]+$", i) for i in (1, 2))
    files = records.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    stored = files.select(date_of.alias("date"), kind_of.alias("kind")).distinct()
    written = out.select(F.col("date").cast("string").alias("date"), "kind").distinct()
    stale = stored.join(written.select("date").distinct(), "date", "left_semi").join(written, ["date", "kind"], "left_anti")
    for row in stale.collect():
        out.drop("date", "kind").limit(0).write.mode("overwrite").json(f"{root.rstrip('/')}/date={row['date']}/kind={row['kind']}")
