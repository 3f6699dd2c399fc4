"""CSV at the edges: a header line, double-quoted fields with inner quotes
doubled, NULL as an empty unquoted field and '' as two quotes. Nothing is trimmed.

Multi-line quoted text cannot be split across tasks, so a multi-line scan reads
each file whole; keep large archives in Parquet and use CSV for exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into ``path`` (created if missing),
    replacing any earlier output completely. Every field but NULL is quoted.

    Spark's own CSV writer can't leave NULL unquoted while it quotes the rest, so
    each row is put together as one string and written as text.
    """
    def quoted(text):
        return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    def field(f: T.StructField):
        value = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            value = F.when(value.isNotNull(), F.to_csv(F.struct(value), _COMMON))
        return F.coalesce(quoted(value), F.lit(""))

    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    # The low 33 bits of the id count a task's rows, and a task writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.concat(F.when(first, F.lit(header + "\n")).otherwise(""), F.concat_ws(",", *[field(f) for f in df.schema.fields]))
    df.select(line.alias("line")).write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


# On read, the parser substitutes its null marker only for an empty *unquoted*
# field, while a quoted "" yields the empty value. A marker no text can hold keeps
# the two apart (an empty marker would turn '' into NULL as well).
_READ_NULL_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema, multi_line: bool = True, null_tokens=()) -> DataFrame:
    """Read CSV written by ``csv_sink`` (or any RFC 4180 writer) with a declared schema.

    ``null_tokens`` lists text values (such as 'NA' or 'n/a') that string columns
    read as NULL, for files from writers that spell missing values that way."""
    df = _scan(spark, path, schema, multi_line)
    tokens = list(null_tokens)
    if not tokens:
        return df
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in strings})


def _scan(spark: SparkSession, path: str, schema, multi_line: bool) -> DataFrame:
    return (
        spark.read.options(**_COMMON)
        .option("nullValue", _READ_NULL_MARKER)
        .option("multiLine", "true" if multi_line else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
