"""Finding and removing personal data, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Removing them isn't enough where other words reveal them: a term
that stands next to one address in text after text, and hardly anywhere else,
identifies it.  So each term near a protected value is weighed by how much of
the value's information it discloses, as counted over the whole corpus:

    log(P(value | term) / P(value)) / log(1 / P(value))

which is 1 if the term occurs only with the value and 0 if it says nothing
about it.  Terms over a threshold are marked as well, in every text that holds
them: one that keeps such a term in clear would still give the value away.  All steps are DataFrame operations on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import scratch_path

#: Patterns by kind, in the order in which equal starts are listed.  Repeated
#: groups are possessive, which matches the same text but needs no stack on long input.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without these can't hold the kind.
MARKS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = "term"

#: Characters on either side of a value in which terms are looked for.
NEARBY = 120
#: Different surroundings in which a term must stand by a value; copies of a text count once.
SUPPORT = 3
DISCLOSED = 0.9

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
NOT_WORD = r"[^\p{L}\p{N}]+"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """All matches of ``pattern`` with their places, counted in code points from 0."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.filter(F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))), lambda p: p["value"].isNotNull())
    state = f"struct<at:int,found:array<{SPAN}>>"

    def add(state_: Column, pair: Column) -> Column:
        start = state_["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state_["found"], F.array(span)).alias("found")).cast(state)

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state), add, lambda s: s["found"])


def base_spans(text: Column) -> Column:
    """The values found by their form, by start and then kind."""

    def found(kind: str, rank: int) -> Column:
        spans = F.filter(matches(text, F.lit(PATTERNS[kind]), kind, rank), lambda s: valid(kind, s["value"]))
        return F.when(text.rlike(MARKS[kind]), spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    return F.array_sort(F.concat(*[found(kind, rank) for rank, kind in enumerate(PATTERNS)]))


def terms(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), NOT_WORD), lambda w: F.length(w) > 2))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``term``: each word, or number, of the texts (id, mark, text) that reveals a value."""
    text = F.col("text")
    spans = docs.select("id", "mark", "text", F.explode(base_spans(text)).alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    before = F.substring(text, F.greatest(F.lit(1), start - NEARBY + 1), F.least(start, F.lit(NEARBY)))
    after = F.substring(text, end + 1, F.lit(NEARBY))
    # words that the edge may have cut are left out
    nearby = F.concat_ws(" ", F.regexp_replace(before, r"^[\p{L}\p{N}]+", ""), F.regexp_replace(after, r"[\p{L}\p{N}]+$", ""))
    near = _stored(spans.select("id", "mark", F.sha2("span.value", 256).alias("value"), nearby.alias("nearby")), "near-values")

    # Few values stand in several different surroundings, and only these have terms to weigh.
    known = near.groupBy("value").agg(F.approx_count_distinct("nearby", 0.01).alias("places"), F.countDistinct("id", "mark").alias("value_texts")).where(F.col("places") >= SUPPORT)
    pairs = near.join(known.drop("places"), "value").withColumn("term", F.explode(terms(F.col("nearby"))))
    weighed = pairs.groupBy("value", "value_texts", "term").agg(F.countDistinct("nearby").alias("places"), F.countDistinct("id", "mark").alias("both")).where(F.col("places") >= SUPPORT)
    counts = docs.select(F.explode(terms(text)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_texts"))
    total = F.lit(float(docs.count()))
    disclosed = F.log(F.col("both") * total / (F.col("term_texts") * F.col("value_texts"))) / F.log((total + 1) / F.col("value_texts"))
    return weighed.join(counts, "term").where(disclosed >= DISCLOSED).select("term").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``pii_spans``: start, rank, end, kind and value of each span.

    Places are code points from 0, ends exclusive.  Spans of different kinds
    may overlap.  Besides the kinds of ``PATTERNS`` there is ``term``, for
    words that disclose a value of this or another text.  A null text has no
    spans.  Rows that repeat an id are each judged by their own text.  A column
    of ``docs`` that is named ``pii_spans`` already is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.drop("pii_spans").select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("mark"))
    texts = docs.select(F.xxhash64(F.col(id_col)).alias("id"), F.xxhash64(F.col(id_col), text).alias("mark"), text.alias("text"))
    # Small tables, which Spark broadcasts if they are under its threshold, and shuffles otherwise.
    telling = _stored(disclosing_terms(texts), "disclosing-terms")
    held = texts.select("mark", F.explode(terms(F.col("text"))).alias("term")).join(telling, "term").groupBy("mark").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    joined = keyed.join(_stored(held, "texts-with-terms"), "mark", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    added = F.when(F.col("terms").isNotNull(), matches(F.col("text"), pattern, TERM, len(PATTERNS))).otherwise(F.array().cast(f"array<{SPAN}>"))
    return joined.select("row.*", F.array_sort(F.concat(base_spans(F.col("text")), added)).alias("pii_spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first names them all."""
    state = "struct<at:int,out:string>"

    def step(s: Column, span: Column) -> Column:
        clear = span["start"] >= s["at"]
        out = F.when(clear, F.concat(s["out"], F.substring(text, s["at"] + 1, span["start"] - s["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), out.alias("out")).cast(state)

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(state), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
