"""Secrets in texts, alone and in parts.

Some secrets show by themselves: an assigned password, an access key, a long hexadecimal run.
Others are only parts: a user name, an endpoint or a random-looking word mean nothing alone.
They are reported when the parts that complete them stand close by, which an interval join
within each text decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.matches import spans
from promolens.session import materialize

# What is reported wherever it stands.
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# What is reported only next to its complement.
LOGIN = r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]+"""
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"
UPPER_HEX = r"(?<![A-Za-z0-9])[0-9A-F]{16,}(?![A-Za-z0-9])"
ENDPOINT = r"""\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9_.:/@%-]+"""

KINDS = ["assign", "access", "hex", "login", "opaque", "endpoint", "short_assign", "upper_hex"]
# The part of a credential that each kind can be.
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret",
         "login": "identifier", "opaque": "secret", "endpoint": "endpoint",
         "short_assign": "secret", "upper_hex": "secret"}
SPAN = "array<struct<start:int,rank:int,end:int>>"


def _ranked(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"))).cast(SPAN)


def _parts(found: DataFrame, column: str) -> DataFrame:
    part = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (i, PARTS[kind])))
    return (found.select("text_key", F.explode(column).alias("s")).distinct()
            .select("text_key", "s", "s.start", "s.end", part[F.col("s.rank")].alias("part")))


def _stretches(start: str, end: str, width: int, around: int = 0) -> Column:
    """Numbers of the stretches of a text that a span touches, and ``around`` more on either side."""
    return F.explode(F.expr(f"sequence({start} div {width} - {around}, {end} div {width} + {around})"))


def credentials(docs: DataFrame, id: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """``(id, spans)`` for each row, spans being ``(kind, start, end)`` in order of place.

    An assigned value of 12 characters or more, an access key and a hexadecimal run are always
    reported.  A login is reported if at most ``reach`` characters lie between it and a secret, an
    opaque word (letters and digits mixed, 20 or more) if an identifier is that close, a shorter
    assigned value or a hexadecimal run in capitals if an identifier or endpoint is, and an
    endpoint if both an identifier and a secret are.  Parts that overlap do not complete each other,
    and what overlaps an always reported span is not reported again.  Places count code points; the end is exclusive.  Null and empty texts have no
    spans.  Links depend on the text alone, so equal texts are linked once and repeated rows
    or ids do not disturb each other.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = spans(whole, ASSIGN)

    def is_long(s: Column) -> Column:
        return F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12

    strong = F.concat(
        _ranked(F.filter(assigned, is_long), "assign"),
        _ranked(spans(whole, ACCESS), "access"), _ranked(spans(whole, HEX), "hex"))
    opaque = F.filter(spans(whole, OPAQUE), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[G-Zg-z]"))
    weak = F.concat(_ranked(spans(whole, LOGIN), "login"), _ranked(opaque, "opaque"),
                    _ranked(spans(whole, ENDPOINT), "endpoint"),
                    _ranked(F.filter(assigned, lambda s: ~is_long(s)), "short_assign"),
                    _ranked(spans(whole, UPPER_HEX), "upper_hex"))
    # Only a text with a weak part and some other part can hold a link; the others need no key.
    found = materialize(
        docs.select(F.col(id).alias("id"), strong.alias("strong"), weak.alias("weak"),
                    F.sha2(whole, 256).alias("text_key"))
        .withColumn("text_key", F.when((F.size("weak") > 0) & (F.size("weak") + F.size("strong") > 1),
                                       F.col("text_key"))),
        "credentials", "found", cache=False)
    linkable = found.where(F.col("text_key").isNotNull())
    near_columns = ["text_key", F.col("start").alias("near_start"), F.col("end").alias("near_end"), F.col("part").alias("near_part")]
    strong_parts = _parts(linkable, "strong").select(near_columns)
    # Texts are cut into stretches of ``reach``; a neighbour touches one that the span touches, or the next.
    weak_parts = _parts(linkable, "weak")
    covered = (weak_parts.withColumn("stretch", _stretches("start", "end", reach))
               .join(strong_parts.withColumn("stretch", _stretches("near_start", "near_end", reach)), ["text_key", "stretch"])
               .where((F.col("near_start") < F.col("end")) & (F.col("start") < F.col("near_end"))).select("text_key", "s"))
    alone = materialize(weak_parts.join(covered, ["text_key", "s"], "left_anti"), "credentials", "alone", cache=False)
    near = strong_parts.union(alone.select(near_columns))
    # Parts of one credential stand side by side: a word that matches two patterns is one part.
    pairs = (alone.withColumn("stretch", _stretches("start", "end", reach, around=1))
             .join(near.withColumn("stretch", _stretches("near_start", "near_end", reach)), ["text_key", "stretch"])
             .where((F.col("near_start") - F.col("end")).between(0, reach) | (F.col("start") - F.col("near_end")).between(0, reach))
             .where(F.col("near_part") != F.col("part")))
    by = {p: F.bool_or(F.col("near_part") == p) for p in ("identifier", "secret", "endpoint")}
    plain = F.col("s.rank").isin(KINDS.index("short_assign"), KINDS.index("upper_hex"))
    linked = (pairs.groupBy("text_key", "s", "part")
              .agg(by["identifier"].alias("identifier"), by["secret"].alias("secret"),
                   by["endpoint"].alias("endpoint"))
              .where(F.when(F.col("part") == "endpoint", F.col("identifier") & F.col("secret"))
                     .when(plain, F.col("identifier") | F.col("endpoint"))
                     .otherwise(F.col("identifier") | F.col("secret")))
              .groupBy("text_key").agg(F.collect_list("s").alias("linked")))
    done = (linkable.join(linked, "text_key", "left")
            .select("id", F.concat("strong", F.coalesce("linked", F.array().cast(SPAN))).alias("spans"))
            .union(found.where(F.col("text_key").isNull()).select("id", "strong")))
    kinds = F.array(*map(F.lit, KINDS))
    return done.select(F.col("id").alias(id), F.transform(F.array_sort("spans"), lambda s: F.struct(
        kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
