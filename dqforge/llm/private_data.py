"""Personal data in texts: values found by pattern, and terms near them that give them away.

**Values.** E-mail addresses, IP addresses, card numbers and phone numbers are protected values, found by
pattern and checked (byte ranges, Luhn checksum, number of digits).

**Terms.** Masking a value is not enough if the words around it name its owner wherever they occur. A value e
has the information content -log p(e), where p(e) is its share of all texts. A term t gives away log(p(e|t) / p(e)) of
it, where p(e|t) is the share of the texts with t that have it next to e. Both are estimated from the
whole corpus. A term that gives away ``DISCLOSURE`` of the content or more, and stood next to the value in at least ``SUPPORT``
different texts, is a span of kind ``term`` wherever it stands next to that value. Words that are common elsewhere give away
little, and exact copies of a text count once.

``masked`` generalises values to their kind and removes the terms.

Everything runs in Spark's own functions. Only values, their surroundings and counts are shuffled, never whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
#: Characters on either side of a value in which terms are looked for.
CONTEXT = 60
SUPPORT = 3
DISCLOSURE = 0.9

# The patterns start only where a run of their first characters starts, and keep what they have matched
# (possessive), so that long runs are read once.
_LOCAL = "A-Za-z0-9._%+-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PATTERNS = (
    rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9]){15,}+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
#: A term: three letters or more between other characters.
WORD = r"(?<=\P{L})\p{L}{3,}+(?=\P{L})"


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == 0, True).when(kind == 1, value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"))
            .when(kind == 2, n.between(16, 19) & F.call_function("luhn_check", digits)).when(kind == 3, n.between(8, 15)))


def _pieces(text: str, pattern: str) -> Column:
    """A text cut at its matches: (value, gap before it); the last gap has no value."""
    cut = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1))
    return F.transform(cut, lambda p: F.struct(p["0"].alias("value"), p["1"].alias("gap")))


def _matches(kind: int, pattern: str) -> Column:
    """The pieces of column ``text``, numbered, or none if nothing matches."""
    pieces = F.transform(_pieces("text", pattern), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), p["value"].alias("value"), p["gap"].alias("gap")))
    likely = F.col("text").contains("@") if "@" in pattern else F.col("text").rlike(pattern)
    return F.when(likely, pieces).otherwise(F.array().cast("array<struct<kind:int,i:int,value:string,gap:string>>"))


def values(docs: DataFrame) -> DataFrame:
    """Protected values in (doc_id, text) with their places, surroundings and a hash of the whole text (``content``).

    Every row of ``docs`` is numbered (``row``) and has at least one row here; ``value`` is null where there is none.
    """
    found = [_matches(kind, pattern) for kind, pattern in enumerate(PATTERNS)]
    gap = F.col("m.gap")
    # A space stands for the start and the end of the text, so that words there are whole.
    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "row", F.xxhash64("text").alias("content"), F.explode_outer(F.concat(*found)).alias("m"))
            .select("doc_id", "row", "content", "m.kind", "m.i", "m.value", F.length(gap).alias("gap"),
                    F.concat(F.when((F.col("m.i") == 0) & (F.length(gap) <= CONTEXT), " ").otherwise(""),
                             F.right(gap, F.lit(CONTEXT))).alias("before"),
                    F.concat(F.left(gap, F.lit(CONTEXT)), F.when(F.length(gap) <= CONTEXT, " ").otherwise("")).alias("next")))
    order = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order).cast("int")
    return (rows.withColumn("end", end).withColumn("after", F.lead("next").over(order))
            .select("doc_id", "row", "kind", F.when(_valid(F.col("kind"), F.col("value")), F.col("value")).alias("value"),
                    (F.col("end") - F.length("value")).alias("start"), "end", "before", "after", "content"))


def _terms(text: str, at: Column) -> Column:
    """Lower-case terms of a short text that starts at ``at``, with their places."""
    start = F.struct(at.alias("at"), F.array().cast("array<struct<term:string,start:int,end:int>>").alias("found"))

    def step(so_far: Column, p: Column) -> Column:
        begin = so_far["at"] + F.length(p["gap"])
        end = begin + F.coalesce(F.length(p["value"]), F.lit(0))
        return F.struct(end.alias("at"), F.array_append(so_far["found"], F.struct(
            F.lower(p["value"]).alias("term"), begin.alias("start"), end.alias("end"))).alias("found"))

    return F.filter(F.aggregate(_pieces(text, WORD), start, step)["found"], lambda t: t["term"].isNotNull())


def revealing_terms(near: DataFrame, docs: DataFrame) -> DataFrame:
    """(entity, term) pairs whose term gives the entity away; ``near`` has a row for each term next to a value."""
    of_entity = near.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    together = (near.groupBy("entity", "term").agg(F.countDistinct("row").alias("n_together"), F.countDistinct("content").alias("texts"))
                .where(F.col("texts") >= SUPPORT).join(of_entity, "entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    in_texts = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    share = F.col("n_entity") / F.greatest(F.lit(docs.count()), "n_entity")
    known = F.least(F.col("n_together") / F.col("n_term"), F.lit(1.0))
    return (together.join(in_texts, "term").where(F.log(known / share) >= -F.log(share) * DISCLOSURE).where(share < 1)
            .select("entity", "term"))


def find_private(docs: DataFrame) -> DataFrame:
    """One row per row of (doc_id, text) with ``found``: its spans as (kind, start, end), sorted.

    ``kind`` is a place in ``KINDS``; places are characters from 0, the end is exclusive. Null and empty texts have no spans.
    """
    rows = stored(values(docs), "values")
    near = (rows.where("value IS NOT NULL").withColumn("entity", F.concat("kind", F.lit(":"), "value"))
            .withColumn("near", F.explode(F.concat(_terms("before", F.col("start") - F.length("before")), _terms("after", F.col("end")))))
            .select("doc_id", "row", "entity", "content", "near.*"))
    near = stored(near, "near")
    terms = near.join(revealing_terms(near, docs), ["entity", "term"]).select(
        "doc_id", "row", F.lit(TERM).alias("kind"), F.lit("").alias("value"), "start", "end")
    span = F.when(F.col("value").isNotNull(), F.struct("kind", "start", "end"))
    return (rows.select("doc_id", "row", "kind", "value", "start", "end").union(terms)
            .groupBy("row", "doc_id").agg(F.array_sort(F.collect_set(span)).alias("found")).drop("row"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]`` in place of values, and without the terms that give them away.

    Overlapping spans are replaced as one, by the kind of the first. Only rows with spans are rebuilt.
    """
    names = docs.columns
    digest = F.sha2(F.col("text").cast("binary"), 256)
    # Spans depend on the text alone, so they are found once for all copies of it.
    spans = find_private(docs.select(digest.alias("doc_id"), "text")).where(F.size("found") > 0).dropDuplicates(["doc_id"])
    chars = F.regexp_extract_all("text", F.lit("(?s)."), F.lit(0))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.array_join(F.slice("_chars", so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0))), "")
        name = F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit("]")))
        part = F.when(s["start"] >= so_far["at"], F.concat(gap, name)).otherwise("")
        return F.struct(F.greatest(s["end"], so_far["at"]).alias("at"),
                        F.array_append(so_far["parts"], part).alias("parts"))

    by_place = F.array_sort(F.transform("_found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(by_place, begin, step)
    found = (docs.join(spans.select(F.col("doc_id").alias("_digest"), F.col("found").alias("_found")), digest == F.col("_digest"), "left")
             .withColumn("_chars", F.when(F.col("_found").isNotNull(), chars)).withColumn("_done", F.when(F.col("_found").isNotNull(), done)))
    rest = F.array_join(F.slice("_chars", F.col("_done.at") + 1, F.size("_chars")), "")
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(F.concat(F.array_join("_done.parts", ""), rest))
    return found.withColumn("text", text).select(*names)


def spans_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, all spans as kind:start:end, and a digest of the values' spans."""
    found = find_private(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    name = lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    only_values = F.filter("found", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(TERM)],
                        F.sha2(F.concat_ws(",", F.transform(only_values, name)).cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform("found", name)).alias("spans"), count(TERM).alias("n_term"))
