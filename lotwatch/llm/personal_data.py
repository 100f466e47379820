"""Find personal data: by its form, and by the words that introduce it.

Addresses, card and phone numbers are known by their form.  The words before them in the
corpus are patterns; how far a pattern and the values it introduces can be trusted follows
from each other in a few rounds.  Trusted patterns then find identifiers of other forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import rows, spans

# Possessive quantifiers and look-behinds only spare retries that cannot match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Values of unknown form: six or more letters, digits and hyphens with at least four digits
# among them, or two capitals, two digits and groups of four, as bank accounts are printed.
IDENTIFIER = (r"(?<![A-Za-z0-9.+/@-])(?:[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,}+(?: [A-Z0-9]{1,3})?+"
              r"|(?=(?:[A-Za-z-]*+[0-9]){4})[A-Za-z0-9][A-Za-z0-9-]{4,}[A-Za-z0-9])(?![A-Za-z0-9@])")
KINDS = ("email", "ip", "card", "phone")

# Rounds without a new trusted pattern after which the search ends.
ROUNDS = 3
# Trust from which on a pattern adds values, and known values that it needs.
TRUSTED = 0.8
KNOWN_VALUES = 5
CONTEXT_CHARACTERS = 30


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def add_known_forms(df: DataFrame) -> DataFrame:
    """Add an array column of spans for each of ``KINDS``, from the column ``text``."""
    text = F.col("text")
    df = df.withColumn("digits_in", text.rlike("[0-9]"))
    df = spans.add_spans(df, "email", EMAIL, only_if=text.contains("@"))
    for name, pattern in (("ip", IP_ADDRESS), ("card", CARD), ("phone", PHONE)):
        df = spans.add_spans(df, name, pattern, only_if=F.col("digits_in"))
    octets = lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255)
    return df.withColumns({
        "ip": F.filter("ip", octets),
        "card": F.filter("card", lambda s: F.length(_digits(s["value"])).between(13, 19) & _luhn(_digits(s["value"]))),
        "phone": F.filter("phone", lambda s: F.length(_digits(s["value"])).between(9, 15)),
    })


def _context(text: Column, start: Column) -> Column:
    """The last word before a place, in lower case."""
    begin = F.greatest(start - CONTEXT_CHARACTERS, F.lit(0))
    return F.lower(F.regexp_extract(F.substring(text, begin + 1, start - begin), r"(\p{L}{2,})[^\p{L}]*$", 1))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Words that reliably introduce personal data: ``pattern``.

    ``mentions`` has ``pattern``, ``value`` and ``known`` (a value known by its form).  A
    pattern is trusted as its values are on average, two unknown ones added; a value is
    trusted like the best pattern that introduces it, and fully if known.  Values trusted in
    one round count as known in the next, so patterns lead to further ones.
    """
    edges = mentions.where("pattern != ''").groupBy("pattern", "value").agg(F.max("known").alias("known"))
    edges = rows.stored(edges, "pattern-values")
    trust = edges.withColumn("trust", F.col("known").cast("double"))
    count = idle = 0
    while True:
        patterns = rows.stored(trust.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 2)).alias("trust"), F.count_if(F.col("trust") >= TRUSTED).alias("known_values")), "pattern-trust")
        trusted = patterns.where((F.col("trust") >= TRUSTED) & (F.col("known_values") >= KNOWN_VALUES)).select("pattern")
        before, count = count, trusted.count()
        idle = idle + 1 if count == before else 0
        if idle == ROUNDS:
            return trusted
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("best"))
        trust = edges.join(values, "value").withColumn("trust", F.when(F.col("known"), 1.0).otherwise(F.col("best")))


def find_personal_data(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Add to the carried rows a column of spans for each of ``KINDS`` and ``context``.

    ``context`` holds identifiers that only their introduction gives away; they do not
    overlap the others.  A null or empty text has no spans.
    """
    work = add_known_forms(rows.carry(docs, carried, text=F.col("text"), row=F.monotonically_increasing_id()))
    work = spans.add_spans(work, "identifier", IDENTIFIER, only_if=F.col("digits_in"))
    known = F.concat(*KINDS)
    work = work.withColumn("known", known).withColumn("identifier", F.filter("identifier", lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))
    told = lambda column, is_known: F.transform(column, lambda s: F.struct(
        _context(F.col("text"), s["start"]).alias("pattern"), s["value"].alias("value"), F.lit(is_known).alias("known"),
        s["start"].alias("start"), s["end"].alias("end")))
    work = work.withColumn("mentions", F.concat(told("known", True), told("identifier", False)))
    found = rows.stored(work.select(rows.ROW, "row", *KINDS, "mentions"), "personal-data")
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    added = mentions.where("NOT known").join(trusted_patterns(mentions), "pattern").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "value"))).alias("context"))
    return found.join(added, "row", "left").select(
        rows.ROW, *KINDS, F.coalesce("context", F.expr(f"cast(array() as array<{spans.SPAN}>)")).alias("context"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of spans of each kind, a digest of them, and all spans."""
    found = find_personal_data(docs, ["doc_id"])
    base = F.concat(*[spans.of_kind(kind, kind) for kind in KINDS])
    return found.select(
        F.col(f"{rows.ROW}.doc_id").alias("doc_id"), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans.joined(base), 256).alias("base_sha256"),
        spans.joined(F.concat(base, spans.of_kind("context", "context"))).alias("spans"))
