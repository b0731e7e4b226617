"""Fuzzy correction of names against a dictionary, as an exact similarity join.

Score of two normalised names ``a`` and ``b`` (lower-cased, runs of characters
other than ASCII letters and digits made one space, trimmed):

* ``sim = 100 * (1 - levenshtein(a, b) / max(len(a), len(b)))``;
* ``0.95 * sim`` of the two with their words sorted;
* 90 when the shorter has at least 3 characters, lies inside the longer, and the
  length ratio is from 1.5 to 8;

the largest of these, rounded half up. A name is corrected when its best score
is above 80; ties go to the smallest dictionary entry number.

Scoring every name against every entry does not scale, so candidates come from
shared trigrams. The q-gram lemma makes this exact: padded texts of up to L
characters with edit distance k share at least L + 2 - 3k trigrams, counting repeats.
The score wanted limits k. So if both names list their trigrams from the rarest on, near names already share one of the first few, and
only those are joined: a trigram that most names have brings no pairs together. A text inside a longer
one shares all its inner trigrams, so its rarest one finds it. Trigrams find every match from ``BLOCKED_SCORE`` up; where lower scores
are asked for as well, names without such a match are compared with all entries that
their length allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import qcol
from ..session import stored

# The lowest score at which two names are sure to share a trigram.
BLOCKED_SCORE = 68
ACCEPT_ABOVE = 80


def normalize_name(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))


def sorted_words(c: Column) -> Column:
    return F.array_join(F.array_sort(F.split(c, " ")), " ")


def trigrams(c: Column) -> Column:
    """Padded trigrams of a normalised name; a repeated one carries its number, so that sets count repeats."""
    padded = F.concat(F.lit("##"), c, F.lit("##"))
    grams = F.transform(F.sequence(F.lit(1), F.length(c) + 2), lambda i: F.substring(padded, i, 3))
    return F.transform(grams, lambda g, i: F.concat(g, F.size(F.filter(F.slice(grams, 1, i + 1), lambda x: x == g)).cast("string")))


def score(a: Column, b: Column, sa: Column, sb: Column) -> Column:
    """Match score of normalised names a, b with word-sorted forms sa, sb (integer)."""
    la, lb = F.length(a), F.length(b)
    longer, shorter = F.greatest(la, lb), F.least(la, lb)
    sim = 100.0 * (1.0 - F.levenshtein(a, b) / longer)
    ssim = 0.95 * (100.0 * (1.0 - F.levenshtein(sa, sb) / F.greatest(F.length(sa), F.length(sb))))
    inside = F.when(la >= lb, F.instr(a, b) > 0).otherwise(F.instr(b, a) > 0)
    ratio = longer / shorter
    partial = F.when((shorter >= 3) & inside & (ratio >= 1.5) & (ratio <= 8), F.lit(90.0)).otherwise(F.lit(0.0))
    return F.round(F.greatest(sim, ssim, partial), 0).cast("int")


def dictionary_lookup_names(dictionary: DataFrame, name_col: str = "drug_name") -> DataFrame:
    """Each normalised dictionary name once, with the earliest entry that gives it."""
    norm = normalize_name(qcol(name_col))
    d = dictionary.where(qcol(name_col).isNotNull()).select(
        norm.alias("norm_name"), F.col("entry_no"), qcol(name_col).alias("drug_name"))
    d = d.where(F.col("norm_name") != "")
    first = F.min(F.struct("entry_no", "drug_name"))
    return (d.groupBy("norm_name").agg(first.alias("e"))
            .select("norm_name", F.col("e.entry_no").alias("entry_no"), F.col("e.drug_name").alias("drug_name")))


def _grams(df: DataFrame, plain: str, words: str, *keep: str) -> DataFrame:
    """One row per trigram of the plain (0) and the word-sorted (1) form."""
    return df.select(*keep, F.explode(F.array(F.struct(F.lit(0).alias("form"), trigrams(F.col(plain)).alias("gs")),
                                              F.struct(F.lit(1).alias("form"), trigrams(F.col(words)).alias("gs")))).alias("f")
                     ).select(*keep, "f.form", F.explode("f.gs").alias("g"))


def _edits(length: Column, least: int, form: Column) -> Column:
    """The most edits, not rounded, at which two names can score ``least``, the longer having ``length`` characters."""
    return length * F.when(form == 0, 1 - (least - 0.5) / 100).otherwise(1 - (least - 0.5) / 95)


def _keys(grams: DataFrame, name: str, common: DataFrame, least: int, own: str, other: str) -> DataFrame:
    """(name, kind, g): the trigrams by which a name meets names of the other side.

    Of each form, the rarest so many that two near names must have one of theirs in common. For texts inside longer ones, the rarest
    inner trigram of the shorter (kind ``own``) meets all trigrams of the longer (kind ``other``).
    """
    rows = grams.join(F.broadcast(common), F.left("g", F.lit(3)) == F.col("gram"))
    of_name = Window.partitionBy(name, "form")
    rank, place = F.row_number().over(of_name.orderBy("n", "g")), F.struct("n", "g")
    plain = F.col("form") == 0
    rows = rows.select(name, "form", "g", rank.alias("rank"), place.alias("place"),
                       F.min(F.when(plain & ~F.col("g").contains("#"), place)).over(of_name).alias("inner"))
    near = F.col("rank") <= F.floor(3 * _edits(F.length(name), least, F.col("form")) + 1e-6) + 1
    kinds = F.array(F.when(near, F.col("form").cast("string")), F.when(F.col("place") == F.col("inner"), own), F.when(plain, other))
    return rows.select(name, "g", F.explode(F.array_compact(kinds)).alias("kind"))


def _candidates(names: DataFrame, lookup: DataFrame, least: int) -> DataFrame:
    """(norm, d_norm) of all pairs that can score ``least`` or more, which must be ``BLOCKED_SCORE`` at least."""
    left, right = _grams(names, "norm", "sorted", "norm"), _grams(lookup, "d_norm", "d_sorted", "d_norm")
    # Names have 37 different characters and the padding, so there are at most 38 ** 3 trigrams.
    common = left.select("g").unionAll(right.select("g")).groupBy(F.left("g", F.lit(3)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    common = stored(common, "trigrams")
    met = _keys(left, "norm", common, least, "inside", "around").join(_keys(right, "d_norm", common, least, "around", "inside"), ["kind", "g"])
    a, b = F.length("norm"), F.length("d_norm")
    longer, shorter = F.greatest(a, b), F.least(a, b)
    fits = (longer >= shorter * 1.5) & (longer <= shorter * 8)
    possible = (F.when(F.col("kind") == "inside", fits & F.col("d_norm").contains(F.col("norm")))
                .when(F.col("kind") == "around", fits & F.col("norm").contains(F.col("d_norm")))
                .otherwise(longer - shorter <= _edits(longer, least, F.col("kind").cast("int")) + 1e-6))
    return met.where(possible).select("norm", "d_norm").distinct()


def _best(pairs: DataFrame) -> DataFrame:
    """The best entry per norm; the smallest entry number wins ties."""
    s = score(F.col("norm"), F.col("d_norm"), F.col("sorted"), F.col("d_sorted"))
    best = F.max(F.struct(s.alias("s"), (-F.col("d_entry")).alias("e"), F.col("d_name").alias("n")))
    return (pairs.groupBy("norm").agg(best.alias("b"))
            .select("norm", F.col("b.s").alias("best_score"), (-F.col("b.e")).alias("best_entry_no"), F.col("b.n").alias("best_name")))


def best_matches(names: DataFrame, dictionary: DataFrame, name_col: str = "drug_name", least: int = 0) -> DataFrame:
    """Best dictionary entry per distinct name that scores ``least`` or more.

    ``names`` has one column ``name``. Returns name, norm, best_entry_no,
    best_score, best_name for names whose normalised form is not empty. Tables are stored
    where several joins read them, which also lets Spark choose each join by their true size.
    """
    lookup = dictionary_lookup_names(dictionary, name_col).select(
        F.col("norm_name").alias("d_norm"), F.col("entry_no").alias("d_entry"), F.col("drug_name").alias("d_name"))
    lookup = stored(lookup.withColumn("d_sorted", sorted_words(F.col("d_norm"))), "dictionary")
    raw = stored(names.where(F.col("name").isNotNull()).distinct().select("name", normalize_name(F.col("name")).alias("norm"))
                 .where(F.col("norm") != ""), "names")
    norms = raw.select("norm").distinct().withColumn("sorted", sorted_words(F.col("norm")))
    # A name equal to a dictionary name scores 100 with that name's earliest entry. From 200 characters on,
    # other entries can round to 100 too, so only shorter names are settled by an equi-join.
    same = norms.join(lookup, (F.col("norm") == F.col("d_norm")) & (F.length("norm") < 200))
    exact = same.select("norm", F.lit(100).alias("best_score"), F.col("d_entry").alias("best_entry_no"), F.col("d_name").alias("best_name"))
    rest = stored(norms.join(exact.select("norm"), "norm", "left_anti"), "names")
    # Most names have a good match, which few trigrams find. Only the others are searched for poorer ones.
    found = exact
    for level in sorted({max(least, BLOCKED_SCORE), max(least, ACCEPT_ABOVE + 1)}, reverse=True):
        best = stored(_best(_candidates(rest, lookup, level).join(rest, "norm").join(lookup, "d_norm")), "matches")
        good = best.where(F.col("best_score") >= level)
        found = found.unionByName(good)
        if level > least:
            rest = stored(rest.join(good, "norm", "left_anti"), "names")
    if least < BLOCKED_SCORE:
        found = found.unionByName(_full_search(rest.join(best.select("norm", "best_score"), "norm", "left"), lookup))
        found = found.where(F.col("best_score") >= least)
    return raw.join(found, "norm").select("name", "norm", "best_entry_no", "best_score", "best_name")


def _full_search(names: DataFrame, lookup: DataFrame) -> DataFrame:
    """The best entry of names that score below ``BLOCKED_SCORE`` with all of them.

    ``names`` has the best score so far, or null. An edit distance is at least the difference in length, so a better
    score s needs 100 * shorter / longer >= s - 0.5, and names are joined to the entries of such lengths.
    """
    sized = lookup.withColumn("d_len", F.length("d_norm"))
    longest = sized.agg(F.max("d_len")).first()[0] or 0
    length, floor = F.length("norm"), F.greatest(F.coalesce("best_score", F.lit(0)) - 0.5, F.lit(0.5))
    first = F.greatest(F.ceil(length * floor / 100), F.lit(1)).cast("int")
    last = F.least(F.floor(length * 100 / floor), F.lit(longest)).cast("int")
    lengths = F.when(first <= last, F.sequence(first, last))
    return _best(names.select("norm", "sorted", F.explode(lengths).alias("d_len")).join(sized, "d_len"))


def corrections(values: DataFrame, dictionary: DataFrame, column: str, least: int = ACCEPT_ABOVE + 1) -> DataFrame:
    """One row per distinct non-null value of ``column`` whose best match scores ``least`` or more:
    product_name, best_entry_no, best_score and corrected_name."""
    names = values.select(qcol(column).alias("name"))
    best = best_matches(names, dictionary, least=least)
    corrected = F.when(F.col("best_score") > ACCEPT_ABOVE, F.col("best_name")).otherwise(F.col("name"))
    return best.select(F.col("name").alias("product_name"), F.col("best_entry_no").cast("bigint"),
                       F.col("best_score").cast("int"), corrected.alias("corrected_name"))


def with_new_entries(known: DataFrame, values: DataFrame, added: DataFrame, column: str, least: int = ACCEPT_ABOVE + 1) -> DataFrame:
    """``corrections`` by a dictionary that has grown by ``added``, from those ``known`` before; only new entries are compared."""
    best = F.max(F.struct("best_score", (-F.col("best_entry_no")).alias("e"), "corrected_name")).alias("b")
    return (known.unionByName(corrections(values, added, column, least)).groupBy("product_name").agg(best)
            .select("product_name", (-F.col("b.e")).alias("best_entry_no"), "b.best_score", "b.corrected_name"))


# Reference SQL (DuckDB, tables as views).
DICTIONARY_LOOKUP_NAMES_SQL = """
WITH d AS (SELECT trim(regexp_replace(lower(drug_name), '[^a-z0-9]+', ' ', 'g')) AS norm_name, entry_no, drug_name
           FROM drug_dictionary WHERE drug_name IS NOT NULL)
SELECT norm_name, min(entry_no) AS entry_no, arg_min(drug_name, entry_no) AS drug_name
FROM d WHERE norm_name <> '' GROUP BY norm_name
"""
