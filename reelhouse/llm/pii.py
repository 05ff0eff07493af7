"""Personal data in texts, found by form and by bootstrapped context.

E-mail addresses, IP addresses, card numbers and phone numbers with a country
code have forms that regular expressions describe.  They are the seeds.  The
words before a seed are a lexical pattern, and identifiers of unknown form that
follow the same words are candidates.  Patterns and identifiers score each
other in turn: a pattern counts as much as the share of its identifiers that
are known, and an identifier as much as its best pattern.  What stands behind
a pattern of high confidence is personal data as well, and supports the other
patterns that it follows, until no further pattern gains that confidence.

Everything is built from Spark's own functions.  The expressions never back up
over what they have read, so their time grows with the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import shared_folder
from reelhouse.tables import read_table

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# The form of each kind, and a pattern that a text must contain for it to be worth a look.
FORMS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9][ -]?[0-9]"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
}
KINDS = [*FORMS]
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Words with a digit or an @ sign can be identifiers of unknown form.
_CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

# A pattern needs this many known identifiers behind it, making up this share of all.
LEAST_KNOWN = 5
CONFIDENCE = 0.8

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def located(text: Column, pattern: str) -> Column:
    """The matches of a pattern with their places in code points and the end of the text before each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.substring(part["gap"], -60, 60).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), none, step, lambda done: done["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits pass the check sum of card numbers."""
    digits = F.reverse(_digits(value))
    twice = F.transform(F.regexp_extract_all(digits, F.lit("[0-9]"), F.lit(0)), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(twice, F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$"),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _by_form(text: Column, kind: str) -> Column:
    pattern, sign = FORMS[kind]
    found = F.filter(located(text, pattern), lambda s: _VALID[kind](s["value"]))
    return F.when(text.rlike(sign), found).otherwise(F.array().cast(_SPANS))


def _candidates(text: Column, known: list[Column]) -> Column:
    """Words that may be identifiers, without punctuation after them, where nothing is found by form."""
    spans = F.transform(located(text, _CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), (s["start"] + F.length(F.regexp_replace(s["value"], r"[.,;:!?)\"']++$", ""))).alias("end"),
        F.lower(s["value"]).alias("value"), s["before"].alias("before")))
    free = F.filter(spans, lambda s: (F.length(_digits(s["value"])) >= 4) | s["value"].contains("@"))
    taken = F.concat(*known)
    free = F.filter(free, lambda s: ~F.exists(taken, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return F.when(text.rlike("[0-9@]"), free).otherwise(F.array().cast(_SPANS))


def _patterns(occurrences: DataFrame, least_known: int, confidence: float) -> DataFrame:
    """Confident patterns (``pattern``, ``found``: their kind), learned from each other's identifiers until no more follow."""
    links = occurrences.groupBy("pattern", "value").agg(F.max("kind").alias("kind")) \
        .withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).checkpoint()
    trusted = links.select("pattern", F.col("kind").alias("found"), F.col("score").alias("trust")).limit(0)
    while True:
        # Only patterns that are not trusted yet are scored, so none can vouch for itself.
        fresh = (links.groupBy("pattern").agg(F.count("kind").alias("known"), F.avg("score").alias("trust"),
                                              F.mode("kind", True).alias("found"))
                 .where((F.col("known") >= least_known) & (F.col("trust") >= confidence))
                 .select("pattern", "found", "trust").checkpoint())
        if fresh.isEmpty():
            return trusted.select("pattern", "found")
        trusted = trusted.unionByName(fresh)
        behind = links.join(fresh, "pattern").where("kind is null")
        discovered = behind.groupBy("value").agg(F.max("trust").alias("best"), F.max_by("found", F.struct("trust", "found")).alias("found"))
        links = (links.join(fresh, "pattern", "left_anti").join(discovered, "value", "left")
                 .select("pattern", "value", F.coalesce("kind", "found").alias("kind"),
                         F.when(F.col("kind").isNull(), F.coalesce("best", "score")).otherwise(F.col("score")).alias("score"))
                 .checkpoint())


def find_personal_data(docs: DataFrame, least_known: int = LEAST_KNOWN, confidence: float = CONFIDENCE) -> DataFrame:
    """For each document the spans of each kind: by form (``email`` ... ``phone``) and by context (``learned``).

    Spans are in code points, the end exclusive.  Null and empty texts have
    none.  Rows are kept as they are; those that repeat a ``doc_id`` are told
    apart by their text.
    """
    shared_folder(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("mark"), text.alias("text"),
                        *(_by_form(text, kind).alias(kind) for kind in KINDS))
    found = found.select("doc_id", "mark", *KINDS, _candidates(F.col("text"), [F.col(k) for k in KINDS]).alias("other")).checkpoint()

    def labelled(spans: str, kind: str | None) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).cast("string").alias("kind"), s.alias("s")))

    each = F.concat(*(labelled(kind, kind) for kind in KINDS), labelled("other", None))
    # A pattern is the two words before an identifier.
    before = F.lower(F.regexp_extract("one.s.before", r"(?:^|\s)([^\s0-9]{1,30}\s+[^\s0-9]{1,30})\s+$", 1))
    occurrences = (found.select("doc_id", "mark", F.explode(each).alias("one"))
                   .select("doc_id", "mark", "one.kind", "one.s.start", "one.s.end", "one.s.value", before.alias("pattern"))
                   .where("pattern <> ''"))
    patterns = _patterns(occurrences, least_known, confidence)
    learned = (occurrences.where("kind is null").join(patterns, "pattern").groupBy("doc_id", "mark")
               .agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("found").alias("kind")))).alias("learned")))
    places = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS]
    joined = found.select("doc_id", "mark", *places).join(
        learned.withColumnsRenamed({"doc_id": "_id", "mark": "_mark"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    return joined.select("doc_id", *KINDS, F.coalesce("learned", F.array().cast(
        "array<struct<start:int,end:int,kind:string>>")).alias("learned"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """For each document how much personal data of each kind it holds, and where."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def named(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    by_form = F.concat(*(named(F.col(k), k) for k in KINDS))
    # All spans of a kind in order of their start, those found by context among them.
    def with_learned(kind: str) -> Column:
        more = F.transform(F.filter("learned", lambda s: s["kind"] == kind),
                           lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        return named(F.array_sort(F.concat(F.col(kind), more)), kind)

    both = F.concat(*map(with_learned, KINDS))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(F.array_join(by_form, ","), 256).alias("base_sha256"), F.array_join(both, ",").alias("spans"))
