"""Pascal-VOC annotation parsing on Spark's built-in XML reader (``from_xml``).

Elements are read by tag name, never by position.  Every leaf is read as text
with surrounding white space preserved, so that class texts such as ``' 3 '``
stay visible to validation; numbers are converted afterwards with exact rules.

A file is *corrupt* when its content is empty or blank, is not well-formed XML,
or its root element is not ``annotation``.  The reader stops at the end of the
root element, so every document is read as the content of an element of its
own: whatever stands beside the root element then shows up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.text import digits_int, signed_int

XML_SCHEMA = (
    "annotation array<struct<_verified:string, filename:string, "
    "size:struct<width:string, height:string>, "
    "object:array<struct<name:string, "
    "bndbox:struct<xmin:string, ymin:string, xmax:string, ymax:string>>>>>, "
    "_VALUE string, _corrupt_record string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Prolog that may precede the root element: BOM, blanks, declaration,
# processing instructions, comments and a simple DOCTYPE.
_PROLOG = r"^\x{FEFF}?(?s:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\])?\s*>)*"
# The root element's end, then only blanks, processing instructions and comments.
_END = (r"(?:</annotation\s*>|<annotation(?:\s[^>]*)?/>)"
        r"(?:\s|<\?(?:[^?]|\?(?!>))*+\?>|<!--(?:[^-]|-(?!->))*+-->)*\z")


def root_name(content: Column) -> Column:
    return F.regexp_extract(content, _PROLOG + r"<([^\s/>!?]+)", 1)


def _enclosed(content: Column, root: Column) -> Column:
    """The document inside an outer element; another root element is renamed to ``annotation``."""
    body = F.regexp_replace(content, _PROLOG, "")
    tag = F.concat(F.lit(r"(?<=</?)\Q"), root, F.lit(r"\E(?=[\s/>])"))
    return F.when(root == "annotation", body).otherwise(F.regexp_replace(body, tag, F.lit("annotation")))


def parse_annotations(files: DataFrame, content: str = "content") -> DataFrame:
    """Add the parsed annotation fields to every row of ``files``.

    Adds ``corrupt, reason, verified, filename, width, height, n_objects`` and
    ``objects`` (array of ``name_text`` and the four corner texts, document
    order).  Image-level fields are null for corrupt files.
    """
    c = F.col(content)
    # The XML is parsed once per row: later expressions read the parsed struct
    # (never call from_xml again), and downstream steps avoid filters that the
    # optimizer would push beneath this projection.
    staged = files.select(*files.columns, root_name(c).alias("_root")).withColumn("_body", _enclosed(c, F.col("_root")))
    document = F.concat(F.lit("<document>"), F.col("_body"), F.lit("</document>"))
    staged = staged.select("*", F.from_xml(document, XML_SCHEMA, XML_OPTIONS).alias("_d"))
    alone = (F.size("_d.annotation") == 1) & F.col("_d._VALUE").isNull() & F.col("_body").rlike(_END)
    reason = (F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit("empty"))
              .when(F.col("_d._corrupt_record").isNotNull() | ~F.coalesce(alone, F.lit(False)), F.lit("malformed"))
              .when(F.col("_root") != "annotation", F.lit("wrong_root")))
    staged = staged.withColumn("_x", F.col("_d.annotation")[0])
    staged = staged.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    objects = F.transform(
        F.coalesce(F.col("_x.object"), F.array()),
        lambda o: F.struct(
            F.coalesce(o["name"], F.lit("")).alias("name_text"),
            o["bndbox"]["xmin"].alias("xmin_text"),
            o["bndbox"]["ymin"].alias("ymin_text"),
            o["bndbox"]["xmax"].alias("xmax_text"),
            o["bndbox"]["ymax"].alias("ymax_text"),
        ),
    )
    return staged.select(
        *[x for x in files.columns],
        (~ok).alias("corrupt"),
        "reason",
        F.when(ok, F.col("_x._verified").isNotNull()).alias("verified"),
        F.when(ok, F.col("_x.filename")).alias("filename"),
        F.when(ok, signed_int(F.col("_x.size.width"))).alias("width"),
        F.when(ok, signed_int(F.col("_x.size.height"))).alias("height"),
        F.when(ok, F.size(objects)).cast("int").alias("n_objects"),
        F.when(ok, objects).alias("objects"),
    )


def annotations(current: DataFrame) -> DataFrame:
    """Image-level view of parsed current files (one row per path)."""
    return parse_annotations(current)


def explode_boxes(parsed: DataFrame) -> DataFrame:
    """One row per object of each non-corrupt annotation, duplicates kept.

    ``obj_pos`` is the 0-based document position.  ``raw_id`` is the class
    text as int when it is plain ASCII digits; corners are trimmed signed
    integers.  A box is valid when ``raw_id`` and all corners are non-null.
    """
    keep = [x for x in ("path", "stem", "session", "filename", "width", "height")
            if x in parsed.columns]
    # Corrupt files carry no object array; the outer explode plus a filter on
    # the generated column keeps the optimizer from re-running the parse.
    exploded = (parsed.select(*keep, F.posexplode_outer("objects").alias("obj_pos", "o"))
                .where(F.col("obj_pos").isNotNull()))
    return exploded.select(
        *keep,
        F.col("obj_pos").cast("int").alias("obj_pos"),
        F.col("o.name_text").alias("name_text"),
        digits_int(F.col("o.name_text")).alias("raw_id"),
        signed_int(F.col("o.xmin_text")).alias("xmin"),
        signed_int(F.col("o.ymin_text")).alias("ymin"),
        signed_int(F.col("o.xmax_text")).alias("xmax"),
        signed_int(F.col("o.ymax_text")).alias("ymax"),
        F.col("o.xmin_text").alias("xmin_text"),
        F.col("o.ymin_text").alias("ymin_text"),
        F.col("o.xmax_text").alias("xmax_text"),
        F.col("o.ymax_text").alias("ymax_text"),
    )


def is_valid_box() -> Column:
    return (F.col("raw_id").isNotNull() & F.col("xmin").isNotNull() & F.col("ymin").isNotNull()
            & F.col("xmax").isNotNull() & F.col("ymax").isNotNull())


def valid_boxes(boxes: DataFrame) -> DataFrame:
    return boxes.where(is_valid_box())
