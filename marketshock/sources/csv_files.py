"""Delimited text files: readers and writers that round-trip the study's tables.

Analysts' text holds the delimiter, quotes, line breaks and meaningful
leading or trailing spaces, so fields holding them are quoted, quotes are
doubled, white space is kept and multi-line records are read back whole. A null is
written as an empty unquoted field and an empty string as ``""``, so the two
stay distinguishable. Output is a folder of part files (one per task), each
with a header, so writing never funnels the data through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketshock import schemas
from marketshock.functions.text import MISSING_TOKENS


def _options(sep: str) -> dict[str, str]:
    return {"sep": sep, "header": "true", "quote": '"', "escape": '"',
            "nullValue": "", "dateFormat": "yyyy-MM-dd",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Write ``df`` as delimited text with a header to the new folder ``path``.

    Existing output is never replaced or deleted: writing to a path that
    already exists fails. Write each export to a new folder instead.
    """
    df.write.mode("errorifexists").options(**_options(sep), encoding=encoding).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Read delimited text written by ``write_csv`` (or a compatible producer).

    A declared schema avoids an inference pass over the data. Header names
    are matched by position and trimmed, so a byte-order mark or padded
    header does not break column access.
    """
    opts = _options(sep)
    # The parser reports an unquoted empty field as the null token and a quoted
    # empty field as the empty value; a null token that never occurs in text
    # keeps the two apart (Spark turns a field equal to the null token into null).
    opts.update({"multiLine": "true", "encoding": encoding, "mode": "FAILFAST",
                 "nullValue": "\u0000"})
    return spark.read.options(**opts).schema(schema).csv(path)


def null_tokens_to_null(df: DataFrame, columns: Sequence[str] | None = None,
                        tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens (``NA``, ``N/A``, ``null``...) in text columns by null.

    Spark's reader knows one null token; files from spreadsheets use several,
    so they are mapped after reading and before any cast. A single space is
    kept as a value.
    """
    types = dict(df.dtypes)
    cols = [c for c in (columns or df.columns) if types.get(c) == "string"]
    return df.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit(None)).otherwise(F.col(c))
                           for c in cols})


def read_event_files(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Raw event records from analysts' semicolon-separated files.

    Columns are known by their order, so padded names and a byte-order mark in the
    header do no harm. Missing-value tokens become null.
    """
    return null_tokens_to_null(read_csv(spark, path, schemas.GAME_EVENTS, ";", encoding))


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of raw comma-separated sales charts; missing-value tokens become null."""
    texts = ", ".join(f"{f.name} STRING" for f in schemas.TITLE_SALES)
    raw = null_tokens_to_null(read_csv(spark, path, texts))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TITLE_SALES])
