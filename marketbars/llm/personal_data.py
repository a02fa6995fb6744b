"""Find personal data in texts: fixed forms first, then what stands in the same contexts.

E-mail and IP addresses, card numbers and phone numbers are found by their form.  These are the
seeds of a bootstrap.  A pattern is the two words before an identifier; it is worth what the
identifiers behind it are worth, and an identifier is worth what its best pattern is.  A few
rounds over the graph of patterns and identifiers spread the seeds' worth.  Identifiers of
no fixed form that follow a pattern of high confidence are reported with the pattern's kind.

All steps are Spark expressions, joins and aggregates; the graph holds one edge for each distinct
pattern and identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm import spans as S
from marketbars.sources.stored import store_table

_LOCAL = r"A-Za-z0-9._%+-"
#: Possessive quantifiers keep long runs linear; a match starts where a run does, or where the last match ended.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A word with a digit or an at sign, without the punctuation around it.  A word is tried after at most three opening signs,
#: so that a long run of them takes time by its length.
IDENTIFIER = r"(?=[\p{L}0-9+@])(?<=(?:^|\s)[(\"']{0,3})(?=[^\s0-9@]*+[0-9@])[\p{L}0-9+@](?:[^\s]*[\p{L}0-9])?"
#: Code points before an identifier in which its pattern is looked for; the next number serves where words are too long for one, and at last the whole text.
CONTEXTS = (60, 1000, 20_000)
ROUNDS = 3
#: Least worth of a pattern, and identifiers it must stand before, to report others.
CONFIDENCE, SUPPORT = 0.9, 10


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _forms() -> tuple:
    card = lambda m: F.length(_digits(m)).between(14, 19) & luhn(_digits(m))
    return (
        ("email", EMAIL, lambda m: F.lit(True)),
        ("ip", IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        ("card", CARD, card),
        ("phone", PHONE, lambda m: F.length(_digits(m)).between(10, 15)),
    )


def _with_context(text: Column, spans: Column) -> Column:
    """Each span with its string and the two words before it, in lower case; null where there are none."""

    def before(s: Column, reach: int | None) -> Column:
        """The two words, if they are whole in the ``reach`` code points before the span."""
        first = F.greatest(s["start"] - reach, F.lit(0)) if reach else F.lit(0)
        part = F.concat(F.when(first == 0, " ").otherwise(""), F.substring(text, first + 1, s["start"] - first))
        return F.nullif(F.regexp_extract(part, r"\s(\S++\s++\S++)[\s(\"']++$", 1), F.lit(""))

    def one(s: Column) -> Column:
        wider = [F.when(s["start"] > reach, before(s, longer)) for reach, longer in zip(CONTEXTS, (*CONTEXTS[1:], None), strict=True)]
        pattern = F.lower(F.coalesce(before(s, CONTEXTS[0]), *wider))
        value = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        return F.struct(s.alias("span"), value.alias("value"), pattern.alias("pattern"))

    return F.transform(spans, one)


def _pattern_worth(edges: DataFrame) -> DataFrame:
    """Patterns of high confidence with the ``kind`` of most of their seeds.

    ``edges`` has a row for each ``pattern`` and ``value``, with the ``kind`` of a seed or null.
    """
    worth = edges.withColumn("worth", F.col("kind").isNotNull().cast("double"))
    for _ in range(ROUNDS):
        patterns = worth.groupBy("pattern").agg((F.sum("worth") / (F.count(F.lit(1)) + 1)).alias("trust"))
        values = worth.select("pattern", "value").join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("trust"))
        worth = edges.join(values, "value").withColumn("worth", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("trust"))).drop("trust")
        worth, _ = store_table(worth, "pattern-graph")
    patterns = worth.groupBy("pattern").agg((F.sum("worth") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("kind"))
    return patterns.where((F.col("trust") >= CONFIDENCE) & (F.col("seeds") >= SUPPORT)).select("pattern", F.col("kind").alias("as"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``more`` for every row: spans (see ``spans``) of fixed forms, and those found by context.

    Null and empty texts have none.  Rows that repeat a doc_id are searched each by itself, and each
    distinct identifier counts once for a pattern.  Other columns are ignored.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    forms = _forms()
    found = docs.select("doc_id", whole.alias("text"), *(S.matches(whole, pattern).alias(f"m_{kind}") for kind, pattern, _ in forms), S.matches(whole, IDENTIFIER).alias("m_other"))
    text = F.col("text")
    spans = [S.located(text, pattern, F.col(f"m_{kind}"), kind, i, keep) for i, (kind, pattern, keep) in enumerate(forms)]
    other = S.located(text, IDENTIFIER, F.col("m_other"), "", len(forms), lambda m: F.length(m) >= 6)
    found = found.select("doc_id", "text", F.concat(*spans).alias("base"), other.alias("other"))
    found = found.select("doc_id", "base", "text", F.filter("other", lambda s: S.clear_of(s, F.col("base"))).alias("other"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "base", _with_context(text, F.concat("base", "other")).alias("seen"))
    found, _ = store_table(found, "identifiers")

    seen = found.select("row", F.explode("seen").alias("s")).where("s.pattern is not null")
    seen = seen.select("row", "s.*", F.nullif("s.span.kind", F.lit("")).alias("kind"))
    patterns = _pattern_worth(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    more = seen.where("kind is null").join(patterns, "pattern").groupBy("row").agg(
        F.collect_list(F.struct(F.col("span.start"), (F.array_position(F.array(*map(F.lit, KINDS)), F.col("as")) - 1).cast("int").alias("order"), F.col("span.end"), F.col("as").alias("kind"))).alias("more")
    )
    return found.join(more, "row", "left").select("doc_id", "base", F.coalesce("more", F.lit([]).cast(S.SPANS)).alias("more"))
