"""Personal data in text: known forms, and identifiers that only their context gives away.

Email and IP addresses, payment cards and phone numbers with a recognisable
form are the seeds. The words around seeds are patterns; a pattern scores by
how many of the identifiers it stands beside are known to be of one kind, and
an unknown identifier by the patterns it stands beside. After a few rounds over
this graph, unknown identifiers beside trusted patterns are reported as well.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remodel.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
LOCAL = "[A-Za-z0-9._%+-]"
# A match can only begin where a run of its first characters begins, or right
# after the last match; saying so keeps long runs without a match linear.
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # a word with a digit or an at sign: a possible identifier of unknown kind
    "": r"(?<!\S)[^\s0-9@]*+[0-9@]\S{3,}+",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CONTEXT = 40

ROUNDS = 3
MIN_SEEDS = 5
TRUSTED = 0.8


def _matches(text: Column, kind: str) -> Column:
    """Matches in order, each with the length of text since the last one and the words beside it."""
    form = F.lit(FORMS[kind])
    between, found = F.split(text, FORMS[kind], -1), F.regexp_extract_all(text, form, F.lit(0))

    def describe(value: Column, k: Column) -> Column:
        left, right = F.right(F.get(between, k), F.lit(CONTEXT)), F.left(F.get(between, k + 1), F.lit(CONTEXT))
        word = lambda side, pattern: F.lower(F.regexp_extract(side, pattern, 1))
        return F.struct(
            F.lit(kind).alias("kind"), k.alias("nth"), F.length(F.get(between, k)).alias("gap"),
            F.length(value).alias("size"), value.alias("value"),
            word(left, r"(?:^|\s)([^\s]+)\s*$").alias("left"), word(right, r"^\s*([^\s]+)").alias("right"))

    return F.transform(found, describe)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a short run of digits passes the Luhn check."""
    n = F.length(digits)

    def counted(k: Column) -> Column:
        digit = F.substr(digits, n - k, F.lit(1)).cast("int") * (k % 2 + 1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), counted), F.lit(0), lambda a, b: a + b) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match of a form is an identifier of that kind."""
    digits = _digits(value)
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def find_matches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: ``row`` (unique), ``doc_id`` and ``matches``, written to the shared folder."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = _matches(F.lit(""), "")
    # forms with a telling character are only tried where it occurs
    tried = [F.when(F.contains(body, F.lit("@")), _matches(body, "email")).otherwise(none),
             F.when(F.contains(body, F.lit("+")), _matches(body, "phone")).otherwise(none),
             *(_matches(body, kind) for kind in ("ip", "card", ""))]
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                                   F.concat(*tried).alias("matches")))


def locate(found: DataFrame) -> DataFrame:
    """One row a match, with ``start`` and ``end`` in code points; failed seeds are dropped."""
    each = found.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where(
        _holds(F.col("kind"), F.col("value"))).select("row", "kind", "start", "end", "value", "left", "right")


def _edges(spans: DataFrame) -> DataFrame:
    """The graph: each distinct (pattern, value, kind), kind empty for unknown identifiers."""
    sides = F.explode(F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right")))
    return spans.select("value", "kind", sides.alias("pattern")).where(F.length("pattern") > 1).distinct()


def discover(spans: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
             trusted: float = TRUSTED) -> DataFrame:
    """Unknown identifiers that their contexts show to be of a kind: ``value``, ``found``.

    A pattern is trusted for a kind when at least ``min_seeds`` different seeds
    stand beside it and its score, the belief in its identifiers over their
    number, reaches ``trusted``.
    """
    edges = cut_lineage(_edges(spans))
    seeds = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    counted = edges.groupBy("pattern").agg(F.count("*").alias("all"), *seeds)
    best = F.greatest(*(F.struct(F.col(f"n_{kind}").alias("n"), F.lit(kind).alias("kind")) for kind in KINDS))
    # Beliefs only add to a pattern that has its seeds, so the others never matter.
    patterns = cut_lineage(counted.withColumn("best", best).where(F.col("best.n") >= min_seeds).select(
        "pattern", "all", F.col("best.n").alias("seeds"), F.col("best.kind").alias("found")))
    unknown = cut_lineage(edges.where("kind = ''").join(patterns, "pattern").select("pattern", "value", "found"))
    scored = patterns.withColumn("score", F.col("seeds") / F.col("all"))
    for step in range(rounds):
        sure = scored.where(F.col("score") >= trusted).select("pattern", "score")
        beliefs = cut_lineage(unknown.join(sure, "pattern").groupBy("value", "found").agg(
            F.max("score").alias("belief")))
        if step < rounds - 1:
            gained = unknown.join(beliefs, ["value", "found"]).groupBy("pattern").agg(F.sum("belief").alias("gained"))
            scored = patterns.join(gained, "pattern", "left").withColumn(
                "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("all"))
    return beliefs.groupBy("value").agg(F.max_by("found", F.struct("belief", "found")).alias("found"))


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``seeds`` and ``found`` for every row: spans with known form, and those found by context.

    A span is ``(start, rank, end)``: code points from 0, end exclusive, and
    ``rank`` the place of its kind in ``KINDS``; both lists are in that order.
    A word that overlaps a seed is never reported again. Null and empty texts
    have no spans; repeated rows are each reported.
    """
    found = find_matches(docs, doc_id, text)
    spans = cut_lineage(locate(found))
    reach = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.partitionBy("row").orderBy("start", "end").rowsBetween(1, Window.unboundedFollowing)
    seed = F.col("kind") != ""
    apart = spans.withColumns({
        "reached": F.max(F.when(seed, F.col("end"))).over(reach),
        "next": F.min(F.when(seed, F.col("start"))).over(onward)}).where(
        seed | ((F.coalesce("reached", F.lit(0)) <= F.col("start"))
                & (F.col("next").isNull() | (F.col("next") >= F.col("end")))))
    apart = cut_lineage(apart.drop("reached", "next"))
    known = apart.join(discover(apart).withColumnRenamed("value", "_value"),
                       (F.col("kind") == "") & (F.col("value") == F.col("_value")), "left")
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    named = known.where(seed | F.col("found").isNotNull()).select(
        "row", seed.alias("seed"), F.struct("start", rank(F.when(seed, F.col("kind")).otherwise(
            F.col("found"))).alias("rank"), "end").alias("span"))
    lists = named.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("seed"), F.col("span")))).alias("seeds"),
        F.sort_array(F.collect_list(F.when(~F.col("seed"), F.col("span")))).alias("found"))
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    return found.select("row", "doc_id").join(lists, "row", "left").select(
        "doc_id", F.coalesce("seeds", empty).alias("seeds"), F.coalesce("found", empty).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"] - 1), s["start"], s["end"])), ",")
