"""Find credentials in texts, also those that only their context gives away.

Some strings are credentials by their form: assignments to a password or token, access
key ids and long hexadecimal runs. Others are weak candidates: an account name, a
40-character key or an endpoint address is harmless alone. A weak candidate is reported
when its complementary parts lie within the same scope, that is within ``scope`` code
points of it: a name needs a secret, a key needs an identifier, an endpoint needs both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.common import written

#: Kinds in the order in which spans of equal start are listed: pattern, and the part it plays.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret"),
    "access": (r"AKIA[A-Z0-9]+", "identifier"),
    "hex": (r"[0-9a-f]{16,}", None),
    "account": (r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "identifier"),
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[0-9])"
            r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", "secret"),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,11}://[^\s"'<>]+""", "endpoint"),
}
BASE = ("assign", "access", "hex")
NEEDS = {"account": ("secret",), "key": ("identifier",), "endpoint": ("identifier", "secret")}
SPAN = "array<struct<start:int,kind:int,end:int>>"


def matched(df: DataFrame, kind: str) -> DataFrame:
    """Add the column ``kind``: spans of the pattern's leftmost matches, in code points.

    The pieces between matches and the matches themselves alternate, so their lengths
    add up to the positions.
    """
    pattern, number = KINDS[kind][0], list(KINDS).index(kind)
    value = F.regexp_extract_all("text", F.lit(pattern), F.lit(2 if kind == "assign" else 0))
    gap_and_match = F.arrays_zip(F.transform(F.split("text", pattern, -1), F.char_length).alias("gap"),
                                 F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.char_length).alias("size"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(gap_and_match, first, step, lambda state: state["spans"])
    found = df.withColumn("_value", value)
    spans = F.when(F.size("_value") > 0, F.slice(spans, 1, F.size("_value"))).otherwise(F.array().cast(SPAN))
    least = {"assign": 12, "access": 18}.get(kind)
    found = found.withColumn(kind, spans)
    if least:
        long_enough = F.filter(F.arrays_zip(F.col(kind).alias("span"), F.col("_value").alias("value")),
                               lambda x: F.char_length(x["value"]) >= least)
        found = found.withColumn(kind, F.transform(long_enough, lambda x: x["span"]))
    return found.drop("_value")


def linked_candidates(parts: DataFrame, scope: int) -> DataFrame:
    """Weak candidates whose complementary parts are near: (doc, linked).

    ``parts`` has (doc, start, kind, end, role). This interval join cuts texts into
    cells as wide as the scope. The first and last start of each role in a cell decide
    for all candidates in the cell and its neighbours, so no pairs are made.
    """
    names, weak = list(KINDS), [list(KINDS).index(kind) for kind in NEEDS]
    cells = (parts.groupBy("doc", F.floor(F.col("start") / scope).alias("cell"), "role")
             .agg(F.min("start").alias("first"), F.max("start").alias("last"))
             .withColumn("cell", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)]))))
    candidates = parts.where(F.col("kind").isin(weak)).withColumn("cell", F.floor(F.col("start") / scope)).drop("role")
    near = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    roles = (candidates.join(cells, ["doc", "cell"]).where(near)
             .groupBy("doc", "start", "kind", "end").agg(F.collect_set("role").alias("roles")))
    complete = F.lit(False)
    for kind, needs in NEEDS.items():
        complete |= ((F.col("kind") == names.index(kind))
                     & (F.size(F.array_intersect("roles", F.array(*map(F.lit, needs)))) == len(needs)))
    return roles.where(complete).groupBy("doc").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Credentials per row of ``docs``: (doc_id, assign, access, hex, linked), arrays of spans.

    A null text counts as empty and has no spans. Rows that repeat an id and a text get
    the same result each; other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind in KINDS:
        found = matched(found, kind)
    found = written(found.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"), *KINDS), "spans")
    roles = F.create_map(*[F.lit(x) for i, (_, role) in enumerate(KINDS.values()) if role for x in (i, role)])
    parts = (found.where(" or ".join(f"size({kind}) > 0" for kind in NEEDS))
             .select("doc", F.explode(F.concat(*[F.col(k) for k, (_, role) in KINDS.items() if role])).alias("span"))
             .select("doc", "span.*").withColumn("role", roles[F.col("kind")]))
    same = F.col("doc.text").eqNullSafe(F.col("of.text")) & F.col("doc.doc_id").eqNullSafe(F.col("of.doc_id"))
    return (found.join(linked_candidates(parts, scope).withColumnRenamed("doc", "of"), same, "left")
            .select("doc.doc_id", *BASE, F.coalesce("linked", F.array().cast(SPAN)).alias("linked")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with weak candidates that their neighbours confirm."""
    base = F.concat(*BASE)
    return (find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
                    F.sha2(listed(base), 256).alias("base_sha256"), listed(F.concat(base, "linked")).alias("spans")))
