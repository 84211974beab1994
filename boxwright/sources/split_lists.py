"""Predefined split lists: files whose line 1 is ``Set=<name>`` and whose other
lines are stems.  Several files may name the same set and a stem may be listed
in several sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.text import rstrip_ws
from boxwright.operators.ranking import rank_within

# Lines are ranked in chunks of this many line numbers per list file, so a
# single huge list never lands in one task.
LINE_CHUNK = 4096


def list_lines(split_lines: DataFrame) -> DataFrame:
    """Stem lines joined to their file's set name: ``split, list_file, line_no, stem``.

    Files whose first line does not start with ``Set=`` contribute nothing;
    stems lose trailing blanks, tabs and CRs, and empty ones are skipped.
    """
    lines = split_lines.dropDuplicates(["list_file", "line_no"])
    headers = (lines.where((F.col("line_no") == 1) & F.col("text").startswith("Set="))
               .select("list_file", F.expr("substring(text, 5)").alias("split")))
    stems = (lines.where(F.col("line_no") > 1)
             .select("list_file", "line_no", rstrip_ws(F.col("text")).alias("stem"))
             .where(F.col("stem") != ""))
    return stems.join(headers, "list_file")


def split_list_assignment(split_lines: DataFrame) -> DataFrame:
    """``(split, stem, pos)``: pos is the stem's first line rank within its set,
    counting lines in ascending ``(list_file, line_no)`` order from 1."""
    lines = list_lines(split_lines)
    ranked = rank_within(
        lines, group=["split"], order=["list_file", "line_no"],
        bucket=[F.col("list_file"), F.floor(F.col("line_no") / LINE_CHUNK)], out="rank")
    return (ranked.groupBy("split", "stem").agg(F.min("rank").alias("pos"))
            .select("split", "stem", F.col("pos").cast("long").alias("pos")))


def split_list_problems(split_lines: DataFrame, paired: DataFrame) -> DataFrame:
    """Unknown stems, stems in several sets and stems repeated within a set."""
    lines = list_lines(split_lines)
    per_set = lines.groupBy("split", "stem").agg(F.count(F.lit(1)).alias("n_lines"))
    n_sets = per_set.groupBy("stem").agg(F.count(F.lit(1)).alias("n_sets"))
    checked = (per_set.join(n_sets, "stem")
               .join(paired.select("stem", F.lit(True).alias("paired")), "stem", "left"))
    problems = F.filter(
        F.array(
            F.when(F.col("paired").isNull(), F.lit("missing_pair")),
            F.when(F.col("n_sets") > 1, F.lit("several_sets")),
            F.when(F.col("n_lines") > 1, F.lit("repeated")),
        ),
        lambda p: p.isNotNull())
    return checked.select("split", "stem", F.explode(problems).alias("problem"))


# Reference SQL (DuckDB dialect) for the split-list assignment.
SPLIT_LIST_ASSIGNMENT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT list_file, line_no, text FROM split_lines
), heads AS (
  SELECT list_file, substr(text, 5) AS split FROM lines WHERE line_no = 1 AND starts_with(text, 'Set=')
), stems AS (
  SELECT list_file, line_no, regexp_replace(text, '[ \t\r\n\f]+$', '') AS stem FROM lines WHERE line_no > 1
), ranked AS (
  SELECT h.split, s.stem, row_number() OVER (PARTITION BY h.split ORDER BY s.list_file, s.line_no) AS r
  FROM stems s JOIN heads h USING (list_file) WHERE s.stem <> ''
)
SELECT split, stem, CAST(min(r) AS BIGINT) AS pos FROM ranked GROUP BY split, stem
"""
