"""Scanning texts for credentials, and linking the parts of those that come in several.

Some findings are certain by their form: assigned passwords and tokens, access identifiers and
long hexadecimal keys. Other parts say little alone: a bare 40-character key, an account name, the address of a service.
These weak candidates are reported only where parts that complete them lie within reach in the same text.
The search for complements is an interval join: parts meet in all steps of the reach that they touch, so it
never pairs all parts of a long text. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import staged

# Form of each certain finding, in the order that breaks ties between equal starts.
ASSIGNED = (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
            r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_ASSIGNED = 6

# Weak parts: a bare key of 40 characters, an account name and the address of a service.
KEY = r"(?<![A-Za-z0-9/+_-])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])"
ACCOUNT = r"(?i)\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}"
ENDPOINT = r"(?i)\b(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"

KINDS: tuple[str, ...] = ("assign", "access", "hex", "key", "account", "endpoint")
# What completes each weak part: all the roles of one of its lines must be within reach.
COMPLEMENTS: dict[str, tuple[str, ...]] = {
    "key": ("access",), "account": ("assign",), "endpoint": ("assign", "access")}
REACH = 400

_MARK = "\x01"
_SPANS = "array<struct<start: int, order: int, end: int>>"


def find_spans(text: Column, pattern: str, order: int, least_value: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``, in code points.

    The matches are set off by a control character, and positions are summed up over the pieces.
    With ``least_value``, matches whose last group is shorter are dropped after they were found.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\x02")), F.lit(f"({pattern})"),
                              F.lit(_MARK + "$1" + _MARK + ("$2" + _MARK if least_value else "")))
    parts = 3 if least_value else 2
    lengths = F.transform(F.split(marked, _MARK), lambda x: F.length(x))
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("begin"),
                     F.array().cast(_SPANS).alias("found"))

    def step(seen: Column, length: Column) -> Column:
        turn = seen["n"] % parts
        span = F.array(F.struct((seen["at"] - F.when(turn == 2, seen["begin"]).otherwise(0)).alias("start"),
                                F.lit(order).alias("order"),
                                (seen["at"] + F.when(turn == 1, length).otherwise(0)).alias("end")))
        complete = (turn == parts - 1) & (length >= least_value)
        return F.struct(
            (seen["at"] + F.when(turn == 2, 0).otherwise(length)).alias("at"), (seen["n"] + 1).alias("n"),
            F.when(turn == 1, length).otherwise(seen["begin"]).alias("begin"),
            F.when(complete, F.concat(seen["found"], span)).otherwise(seen["found"]).alias("found"))

    return F.when(F.contains(marked, F.lit(_MARK)), F.aggregate(lengths, start, step, lambda seen: seen["found"])
                  ).otherwise(F.array().cast(_SPANS))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined by start and then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _completed(found: DataFrame, reach: int) -> DataFrame:
    """The weak spans with a complement within ``reach`` code points: (row, linked)."""
    parts = found.where(F.size("weak") > 0).select("row", F.explode("base").alias("part")).select(
        "row", F.col("part.order").alias("role"), F.col("part.start").alias("part_start"),
        F.col("part.end").alias("part_end"), F.explode(F.sequence(
            F.floor(F.col("part.start") / reach), F.floor(F.col("part.end") / reach))).alias("step"))
    needs = F.create_map(*[x for weak, roles in COMPLEMENTS.items() for x in (
        F.lit(KINDS.index(weak)), F.array(*[F.lit(KINDS.index(r)) for r in roles]))])
    weak = found.select("row", F.explode("weak").alias("span")).select(
        "row", "span", F.explode(needs[F.col("span.order")]).alias("role"))
    steps = F.sequence(F.floor((F.col("span.start") - reach) / reach),
                       F.floor((F.col("span.end") + reach) / reach))
    near = weak.withColumn("step", F.explode(steps)).alias("w").join(
        parts.alias("p"), (F.col("w.row") == F.col("p.row")) & (F.col("w.role") == F.col("p.role"))
        & (F.col("w.step") == F.col("p.step")) & (F.col("p.part_start") <= F.col("w.span.end") + reach)
        & (F.col("p.part_end") >= F.col("w.span.start") - reach), "left_semi")
    return near.groupBy("row").agg(F.collect_set("span").alias("linked"))


def scan_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Credentials in every text of ``docs`` (doc_id, text).

    Returns doc_id, base (certain findings) and spans (those and the weak parts that others complete), as arrays of
    (start, order, end); ``order`` is the place in ``KINDS``, positions are in code points, ends exclusive. NULL and
    empty texts have none; repeated rows are scanned each for itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(find_spans(text, ASSIGNED, 0, LEAST_ASSIGNED), find_spans(text, ACCESS, 1),
                                 find_spans(text, HEX, 2)))
    weak = F.when(F.size("base") > 0, F.concat(
        find_spans(text, KEY, 3), find_spans(text, ACCOUNT, 4), find_spans(text, ENDPOINT, 5))
    ).otherwise(F.array().cast(_SPANS))
    found = staged(docs.select("doc_id", "text").withColumn("base", base).withColumn("weak", weak)
                   .select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", "weak"), "secrets")
    linked = F.coalesce("linked", F.array().cast(_SPANS))
    return found.join(_completed(found, reach), "row", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", linked)).alias("spans"))
