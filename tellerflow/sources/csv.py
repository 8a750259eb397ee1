"""Headed CSV feeds: read as text, cast by a map, and write with fixed text forms.

Feeds arrive as comma-separated files with a header.  Reading keeps every
value as text exactly as delivered (leading zeros, spaces, quotes, Unicode)
and maps the usual missing-value tokens to NULL; columns are matched by the
header's names, never by position.  ``multiline`` must be set for files with
line breaks inside quoted fields; it stops Spark from splitting one file
across tasks, so it is off by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.functions.columns import NA_TOKENS, fail


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  na_tokens: Sequence[str] = NA_TOKENS, multiline: bool = False) -> DataFrame:
    """Every column as text; fields equal to one of ``na_tokens`` become NULL."""
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').option("multiLine", multiline)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").csv(path))
    names = list(columns) if columns is not None else raw.columns
    missing = [c for c in names if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    tokens = [t for t in na_tokens]
    return raw.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in names])


def cast_by_map(df: DataFrame, cast_map: dict[str, T.DataType | str],
                what: str = "feed") -> DataFrame:
    """Cast the listed text columns; a non-NULL value that does not convert fails the job.

    Integers accept only whole decimal numbers ('1.5' and 'abc' fail).
    """
    out = []
    for c in df.columns:
        if c not in cast_map:
            out.append(F.col(c))
            continue
        t = cast_map[c]
        t = T._parse_datatype_string(t) if isinstance(t, str) else t
        src = F.col(c)
        cast = src.try_cast(t)
        bad = src.isNotNull() & cast.isNull()
        out.append(F.when(bad, fail(F.concat(F.lit(f"{what}.{c}: not a {t.simpleString()}: "),
                                             src))).otherwise(cast).alias(c))
    return df.select(*out)


def _text_form(c: str, t: T.DataType) -> Column:
    x = F.col(c)
    if isinstance(t, T.BooleanType):
        return F.when(x, "True").when(~x, "False")
    if isinstance(t, T.DateType):
        return F.date_format(x, "yyyy-MM-dd")
    return x.cast("string")  # timestamps too: a fraction without its closing zeros


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV files into a new folder with fixed text forms.

    Numbers print as plain digits with the column's scale, dates as
    yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss plus a trimmed fraction
    when non-zero, booleans as True/False and NULL as an empty field.  Text
    keeps its spaces and case; fields with commas, quotes or line breaks are
    quoted.  Each task writes its own file, so the export scales out.
    """
    text = df.select(*[_text_form(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    (text.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))
