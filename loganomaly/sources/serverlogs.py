r"""Text access logs as web servers write them: the combined format, with the latency at the end.

    10.0.0.7 - - [10/Mar/2026:13:55:36 +0000] "GET /a?b=1 HTTP/1.1" 200 512 "-" "curl/8.5" 35.2

A lone ``-`` stands for a missing value. Characters that would break a line
are written as ``\xHH``, one for each UTF-8 byte, and come back as they were.
As in all other sources, the time is taken as written and its zone is not applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Address, identity, user, time, request, status, size; then optionally referrer, agent and latency.
LINE_FORM = (
    r'^[^ "]* [^ "]* [^ "]* \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] '
    r'"[^ "]* [^ "]* HTTP/[0-9.]+" [^ "]* [^ "]*( "[^"]*" "[^"]*"( [^ "]*)?)?$'
)
#: A backslash that starts no escaped byte.
BAD_ESCAPE = r"\\(?!x[0-9A-Fa-f]{2})"
SERVER_TIME = "dd/MMM/yyyy:HH:mm:ss"


def _field(text: Column) -> Column:
    """The value of a written field: null for a lone ``-``, else with its escaped bytes decoded."""
    # Escaped bytes become percent escapes, which Spark decodes as UTF-8; what means something there is escaped first.
    percent = F.replace(F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B")), F.lit("\\x"), F.lit("%"))
    return F.when(text == "-", F.lit(None)).when(text.contains("\\"), F.try_url_decode(percent)).otherwise(text)


def parse_server_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Raw request records of server log lines, in place of ``column``; other columns are kept.

    Adds timestamp, ip, method, url, status and response_time as text, a null
    label, and ``unread``: the whole line where it has another form or names no
    real time, else null. Blank lines give no row.
    """
    line, quoted, head, request, tail = map(F.col, (column, "_quoted", "_head", "_request", "_tail"))
    # Each step is a projection of its own, so that a line is split, checked and dated once and not once for every field.
    parts = lines.where(line.rlike(r"\S")).withColumn("_quoted", F.split(line, '"')).withColumns(
        {name: F.split(F.get(quoted, F.lit(i)), " ") for i, name in enumerate(("_head", "_request", "_tail"))})
    parts = parts.withColumn("_time", F.when(line.rlike(LINE_FORM), F.try_to_timestamp(F.substring(F.get(head, F.lit(3)), 2, 20), F.lit(SERVER_TIME))))
    parts = parts.withColumn("_readable", F.coalesce(F.col("_time").isNotNull() & ~(line.contains("\\") & line.rlike(BAD_ESCAPE)), F.lit(False)))
    readable = F.col("_readable")
    fields = {
        "timestamp": F.date_format("_time", "yyyy-MM-dd'T'HH:mm:ss"), "ip": _field(head[0]), "method": _field(request[0]),
        "url": _field(request[1]), "status": _field(tail[1]), "response_time": _field(F.substring(F.get(quoted, F.lit(6)), 2, 2**31 - 1)),
    }
    kept = [c for c in lines.columns if c != column]
    return parts.select(
        *kept, *[F.when(readable, value).alias(name) for name, value in fields.items()],
        F.lit(None).cast("bigint").alias("label"), F.when(~readable, line).alias("unread"))
