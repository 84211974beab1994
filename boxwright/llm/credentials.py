"""Secret scan that links the parts of multipart credentials.

Strong patterns report a span by themselves.  Weak ones match much harmless
text: account names, addresses, and long mixed tokens.  They count only where
complementary parts stand close together, which an interval join over the
parts' positions finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.common import stored

# kind: (pattern, group that is measured, least characters in it)
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "user": (r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]+)""", 1, 3),
    "opaque": (r"[A-Za-z0-9+/]{20,}", 0, 20),
    "endpoint": (r"[a-z][a-z0-9+.-]*://[^\s\"'<>]+", 0, 8),
}
KINDS = (*STRONG, *WEAK)
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "user": "identifier",
         "endpoint": "endpoint"}
# Roles that must stand in scope before a weak part counts.
NEEDS = {"user": ("secret",), "opaque": ("identifier",), "endpoint": ("identifier", "secret")}
# Most characters between the end of one linked part and the start of the next.
SCOPE = 300


def _possible(text: Column, kind: str) -> Column:
    """Whether a text can hold reported parts of a kind, by the cheapest sufficient test."""
    assigns = text.contains("=") | text.contains(":")
    if kind == "access":
        return text.contains("AKIA")
    if kind == "hex":
        return text.rlike("[0-9a-f]{32}")
    if kind in ("assign", "user"):
        return assigns & text.rlike((STRONG | WEAK)[kind][0])
    # Other weak parts count only beside an identifier.
    return text.contains("AKIA") | _possible(text, "user")


def _found(text: Column, kind: str) -> Column:
    """All matches of a kind in order, each with the characters between it and the match before."""
    pattern = (STRONG | WEAK)[kind][0]
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), hits.alias("hit"))
    rows = F.transform(rows, lambda r, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), r["gap"].alias("gap"), r["hit"].alias("hit")))
    # The text after the last match is a gap without a match.
    return F.when(_possible(text, kind), F.filter(rows, lambda r: r["hit"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,i:int,gap:int,hit:string>>"))


def find_parts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Strong and weak parts: ``_bw_id, _bw_text (hash), kind, start, end`` in characters, end exclusive."""
    body = F.col(text)
    hits = (docs.where(_possible(body, "assign") | _possible(body, "access") | _possible(body, "hex") | _possible(body, "user"))
            .select(F.col(doc_id).alias("_bw_id"), F.xxhash64(body).alias("_bw_text"),
                    F.explode(F.concat(*[_found(body, kind) for kind in KINDS])).alias("m"))
            .select("_bw_id", "_bw_text", "m.*").dropDuplicates(["_bw_id", "_bw_text", "kind", "i"]))
    # Positions are running sums over the matches of one document.
    before = Window.partitionBy("_bw_id", "_bw_text", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("hit")).over(before)
    long_enough = F.lit(False)
    for number, kind in enumerate(KINDS):
        pattern, group, least = (STRONG | WEAK)[kind]
        value = F.regexp_extract("hit", pattern, group) if group else F.col("hit")
        fits = F.length(value) >= least
        if kind == "opaque":
            fits &= value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        long_enough = F.when(F.col("kind") == number, fits).otherwise(long_enough)
    return (hits.withColumn("end", end).where(long_enough)
            .select("_bw_id", "_bw_text", "kind", (F.col("end") - F.length("hit")).alias("start"), "end"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep strong parts, and weak ones with complements at most ``scope`` characters before or after them.

    Only the facing ends of two parts matter, however long the parts are.
    Positions are negative when looking ahead, so one condition serves both
    directions.  They are cut into cells of ``scope``, so only neighbours meet.
    """
    def ends(before: str, after: str) -> Column:
        return F.explode(F.array(F.struct(F.lit(False).alias("ahead"), F.col(before).alias("at")),
                                 F.struct(F.lit(True).alias("ahead"), (-F.col(after)).alias("at"))))

    role = F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (KINDS.index(k), ROLES[k])]), F.col("kind"))
    cell = F.floor(F.col("o.at") / scope)
    offers = (parts.select(F.col("_bw_id").alias("o_id"), F.col("_bw_text").alias("o_text"), role.alias("o_role"),
                           ends("end", "start").alias("o"))
              .select("*", F.explode(F.array(cell, cell + 1)).alias("o_cell")))
    near = ((F.col("_bw_text") == F.col("o_text")) & F.col("_bw_id").eqNullSafe(F.col("o_id"))
            & (F.col("w.ahead") == F.col("o.ahead")) & (F.floor(F.col("w.at") / scope) == F.col("o_cell"))
            & (F.col("w.at") - F.col("o.at")).between(0, scope))
    kept = parts.where(F.col("kind") < len(STRONG))
    for kind, roles in NEEDS.items():
        weak = parts.where(F.col("kind") == KINDS.index(kind))
        for wanted in roles:
            # A part with complements on both sides is found twice.
            weak = (weak.select("*", ends("start", "end").alias("w"))
                    .join(offers.where(F.col("o_role") == wanted), near, "left_semi").drop("w").distinct())
        kept = kept.unionByName(weak)
    return kept


def scan_secrets(docs: DataFrame, scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text",
                 out: str = "secrets") -> DataFrame:
    """Add ``out``: ``spans``, the secrets of each document by position.

    A span has ``kind, start, end``.  Weak spans inside or across a strong one
    may repeat its characters.  Null and empty texts have no spans; repeated
    rows get the same ones.  An empty table gives an empty result.
    """
    names = F.array(*[F.lit(k) for k in KINDS])
    parts = stored(find_parts(docs, doc_id, text), "credential-parts")
    spans = (link_parts(parts, scope).groupBy("_bw_id", "_bw_text")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("s"))
             .select(F.struct("_bw_id", "_bw_text").alias("_bw_of"), F.transform("s", lambda s: F.struct(
                 names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("_bw_spans")))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != out.lower()]
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (docs.withColumn("_bw_hash", F.xxhash64(F.col(text)))
            .join(spans, (F.col("_bw_hash") == F.col("_bw_of")["_bw_text"])
                  & F.col(doc_id).eqNullSafe(F.col("_bw_of")["_bw_id"]), "left")
            .select(*kept, F.struct(F.coalesce("_bw_spans", none).alias("spans")).alias(out)))


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """The text with every span (sorted by start) replaced by ``mark``."""
    def cut(acc: Column, span: Column) -> Column:
        inside = F.greatest(F.lit(0), span["start"] - acc["at"]).cast("int")
        skip = F.greatest(F.lit(0), span["end"] - acc["at"]).cast("int")
        overlaps = span["start"] < acc["at"]
        return F.struct(
            F.concat(acc["done"], F.substring(acc["rest"], F.lit(1), inside),
                     F.when(overlaps, "").otherwise(mark)).alias("done"),
            F.substring(acc["rest"], skip + 1, F.length(acc["rest"])).alias("rest"),
            F.greatest(acc["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("done"), text.alias("rest"), F.lit(0).cast("long").alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, cut, lambda acc: F.concat(acc["done"], acc["rest"])))
