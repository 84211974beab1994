"""Shared pieces of the corpus operators.

Operators that judge documents one by one return every input column plus one
struct column that holds their results.  An input column of the same name is
replaced; no other input column is touched.  Working columns start with
``_bw_``, a prefix that input tables must not use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.settings import checkpoint_root

# ASCII white space: space and tab to carriage return.
SPACE_CHARS = " \t\n\x0b\x0c\r"
# In Java patterns \s is exactly these characters.
SPACES = r"\s+"
WORD = r"\S+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    planner knows the real size of the table.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of a table, also those with dots or backticks in their names."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
