"""Find and mask secrets in texts: assigned passwords and keys, key ids, hex strings, random strings.

Three kinds have a fixed form.  The fourth, ``random``, is any other long string whose
characters are spread like those of a generated key: a window slides over the string, the
counts of its characters are updated for the one that enters and the one that leaves, and the
highest Shannon entropy of a window is compared with the limit for the string's characters.
Long parts between separators are compared by themselves too, so that ``id=`` before a key does
not raise its limit.
Everything is a Spark expression on one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm import spans as S

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-"
#: A string that could be a random key, or hold one: long, with a digit and a letter.
CANDIDATE = rf"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])(?=[0-9+/=_-]*+[A-Za-z])[A-Za-z0-9+/=_-]{{{WINDOW},}}+"
#: The same between separators.
PART = rf"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{{{WINDOW},}}+"
#: Bits for each character of a window, by the characters the string is made of: about one random window in a hundred has less.
LIMITS = ((r"^(?:0[xX])?[0-9A-Fa-f]+$", 2.9), (r"^(?:[A-Z0-9]+|[a-z0-9]+)$", 3.3), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.8))
#: Strings that look random but are no secrets: UUIDs, digests named as such, dated file and path names, words and numbers in one case.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"^(?:sha(?:1|256|384|512)|md5)[-=]",
    r"^(?:[A-Za-z]+[0-9]{0,4}[/_=-]+)++[A-Za-z]*[0-9]{0,8}$",
    r"^[+/=_-]*+(?:(?:[a-z]++[0-9]{0,4}+|[0-9]{1,8}+[a-z]{0,2}+)(?:[+/=_-]++|$))++$",
    r"^[+/=_-]*+(?:(?:[A-Z]++[0-9]{0,4}+|[0-9]{1,8}+[A-Z]{0,2}+)(?:[+/=_-]++|$))++$",
)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits for each character, of any ``window`` characters of ``value``."""
    place = lambda c: F.instr(F.lit(ALPHABET), c)
    entering = F.transform(F.split(value, ""), lambda c, i: F.struct((i + 1).alias("i"), place(c).alias("new")))
    leaving = F.concat(F.array_repeat(F.lit(-1), window), F.transform(F.split(value, ""), place))
    term = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    # Each list is made once for the whole string; a look-up in it for every character would make it anew each time.
    steps = F.zip_with(entering, F.slice(leaving, F.lit(1), F.length(value)), lambda c, old: F.struct(c["i"].alias("i"), c["new"].alias("new"), old.alias("old")))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def slide(done: Column, step: Column) -> Column:
        new, old = F.get(done["counts"], step["new"]), F.coalesce(F.get(done["counts"], F.when(step["old"] >= 0, step["old"])), F.lit(0))
        same = step["new"] == step["old"]
        total = F.when(same, done["sum"]).otherwise(done["sum"] + term(new + 1) - term(new) + term(old - 1) - term(old))
        counts = F.transform(done["counts"], lambda n, k: n + (k == step["new"]).cast("int") - (k == step["old"]).cast("int"))
        least = F.when(step["i"] >= window, F.least(done["least"], total)).otherwise(done["least"])
        return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

    full = F.aggregate(steps, start, slide, lambda done: done["least"])
    return F.log2(F.lit(float(window))) - full / window


def _unlike_words(value: Column) -> Column:
    """Whether the entropy of a string reaches the limit for its characters, and it is not of an allowed form."""
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return F.when(_allowed(value), False).otherwise(highest_entropy(value) >= limit)


def _allowed(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(pattern)
    return allowed


def _random(value: Column) -> Column:
    parts = F.filter(S.matches(value, PART), lambda part: part != value)
    return ~_allowed(value) & F.exists(F.concat(F.array(value), parts), _unlike_words)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans of all secrets in ``text`` (see ``spans``), to every row.

    Spans of the fixed forms can overlap each other; a random string counts only where no fixed
    form was found.  A null or empty text has none.  A column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    forms = (
        ("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 12),
        ("access", ACCESS, lambda m: F.lit(True)),
        ("hex", HEX, lambda m: F.lit(True)),
        ("random", CANDIDATE, _random),
    )
    kept = docs.drop("secrets")
    taken = {c.lower() for c in kept.columns}
    name = {kind: next(n for n in (f"_{kind}{'_' * i}" for i in range(len(taken) + 1)) if n not in taken) for kind, *_ in forms}
    found = kept.select("*", *(S.matches(whole, pattern).alias(name[kind]) for kind, pattern, _ in forms))
    spans = {kind: S.located(whole, pattern, F.col(name[kind]), kind, i, keep) for i, (kind, pattern, keep) in enumerate(forms)}
    fixed = found.select(*kept.columns, F.concat(spans["assign"], spans["access"], spans["hex"]).alias("secrets"), spans["random"].alias(name["random"]))
    more = F.filter(name["random"], lambda s: S.clear_of(s, F.col("secrets")))
    return fixed.select(*kept.columns, F.concat("secrets", more).alias("secrets"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones become one.  Other texts stay as they are."""
    found = find_secrets(docs, text)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    value = F.col(text)

    def add(done: Column, s: Column) -> Column:
        fresh = s["start"] + 1 >= done["at"]
        between = F.concat(done["out"], F.substring(value, done["at"], s["start"] + 1 - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"] + 1).alias("at"), F.when(fresh, between).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(F.array_sort("secrets"), start, add, lambda done: F.concat(done["out"], F.substring(value, done["at"], F.length(value))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, masked).otherwise(value)).select(*docs.columns)
