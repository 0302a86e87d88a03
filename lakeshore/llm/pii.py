"""Find and replace personal data, and words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. A word that keeps appearing beside one such value, in different
surroundings, can identify it even after the value is gone. How much a word
discloses is its pointwise mutual information with the value over the whole
corpus, as a share of the information in the value itself; words above a
threshold are replaced too, wherever they stand in the texts that mention the
value.

Everything is built-in SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import staged
from lakeshore.sources.tables import read_table

#: Kinds in the order in which results list them. Possessive repeats and
#: look-behinds keep the time linear on long runs of digits or letters and
#: find the same leftmost matches as plain repeats.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Characters on either side of a value that count as its surroundings.
CONTEXT_CHARS = 60
#: Different surroundings that a value and a word must share before they count.
LEAST_CONTEXTS = 3
#: A word is replaced when it discloses this share of a value's information.
DISCLOSURE = 0.5
_CONTEXT_WORD = r"""(?<=[\x20\x09-\x0D,;:!?"'<>\p{Ps}\p{Pe}\p{Pi}\p{Pf}])\p{L}{3,}+(?=[\x20\x09-\x0D.,;:!?"'<>\p{Ps}\p{Pe}\p{Pi}\p{Pf}])"""


def _matches(text: Column, pattern: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _located(text: Column, pattern: str | Column, found: Column) -> Column:
    """array<struct<start, end, value>> of the matches ``found``, in code points."""
    between = F.split(text, pattern, -1)
    # The text before match i is piece i, so starts are running sums of lengths.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + F.length(piece["between"])
        end = at + F.length(piece["value"])
        span = F.struct(at.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pieces = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                        lambda value, gap: F.struct(value.alias("value"), gap.alias("between")))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step)["spans"]).otherwise(start["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    def at_most_255(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+(?=.)", "")
        return (F.length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(256)) <= 255)

    return F.forall(F.split(value, r"\."), at_most_255)


def _valid_card(value: Column) -> Column:
    """The Luhn checksum: from the right, every second digit counts double, less 9 if above 9."""
    places = F.split(F.reverse(_digits(value)), "")
    counted = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def find_values(docs: DataFrame) -> DataFrame:
    """``docs`` with one column per kind of PATTERNS: the spans found in ``text``."""
    text = F.coalesce("text", F.lit(""))
    # A cheap look for a character that the kind can't do without.
    needs = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike("[0-9]"), "card": text.rlike("[0-9]")}
    checks = {"ip": _valid_ip, "card": _valid_card, "phone": _valid_phone}
    # Matches are a column of their own, so that each pattern runs only once for them.
    searched = docs.withColumns({f"{kind}_matches": F.when(needs[kind], _matches(text, pattern))
                                .otherwise(F.array().cast("array<string>")) for kind, pattern in PATTERNS.items()})
    spans = {kind: _located(text, pattern, F.col(f"{kind}_matches")) for kind, pattern in PATTERNS.items()}
    return searched.withColumns({kind: _passing(found, checks[kind]) if kind in checks else found
                                 for kind, found in spans.items()}).drop(*[f"{kind}_matches" for kind in PATTERNS])


def _passing(spans: Column, check: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda span: check(span["value"]))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """The words that disclose a value of a text: doc_id, text_hash and ``terms``, in lower case.

    A value's surroundings are the characters on either side of each mention;
    equal surroundings, as in copies of a document, count once.
    """
    values = F.concat(*[F.col(kind) for kind in PATTERNS])
    mentions = staged(
        find_values(docs.select("doc_id", "text")).where(F.size(values) > 0)
        .select("doc_id", "text", F.explode(values).alias("m"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("m.value").alias("value"),
                F.greatest(F.col("m.start") - CONTEXT_CHARS, F.lit(0)).alias("from"), F.col("m.end").alias("to"), "text",
                F.col("m.start").alias("start"))
        .select("doc_id", "text_hash", "value", (F.col("from") == 0).alias("opens"),
                (F.length("text") <= F.col("to") + CONTEXT_CHARS).alias("closes"),
                F.expr("substring(text, `from` + 1, start - `from`)").alias("before"),
                F.expr(f"substring(text, `to` + 1, {CONTEXT_CHARS})").alias("after")))
    # The text's own start and end bound a word as a space does; a cut does not.
    near = F.array(F.concat(F.when(F.col("opens"), " ").otherwise(""), "before"),
                   F.concat("after", F.when(F.col("closes"), " ").otherwise("")))
    words = mentions.select("value", F.xxhash64("before", "after").alias("context"), F.explode(near).alias("near")) \
        .select("value", "context", F.explode(_matches(F.col("near"), _CONTEXT_WORD)).alias("word")) \
        .withColumn("term", F.lower("word"))
    contexts = mentions.select("value", F.xxhash64("before", "after").alias("context")).distinct() \
        .groupBy("value").agg(F.count("*").alias("contexts")).where(F.col("contexts") >= LEAST_CONTEXTS)
    shared = words.select("value", "term", "context").distinct().groupBy("value", "term") \
        .agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_CONTEXTS)
    candidates = staged(shared.join(contexts, "value"))
    tokens = docs.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).select(F.lower("word").alias("term"))
    frequency = tokens.groupBy("term").agg(F.count("*").alias("n"))
    totals = docs.agg(F.sum(F.length("text")).alias("chars"))
    windows = F.greatest(F.lit(1.0), F.col("chars") / (2.0 * CONTEXT_CHARS))
    chance = F.least(F.lit(1.0), F.col("n") / windows)
    information = F.log2(F.col("together") / F.col("contexts") / chance)
    revealing = staged(
        candidates.join(frequency, "term").join(F.broadcast(totals))    # one row of totals
        .where(information >= DISCLOSURE * F.log2(windows / F.col("contexts"))).select("value", "term"))
    # One row per value, so that the join makes no more rows than there are mentions.
    by_value = revealing.groupBy("value").agg(F.collect_set("term").alias("terms"))
    return mentions.select("doc_id", "text_hash", "value").distinct().join(by_value, "value").groupBy("doc_id", "text_hash") \
        .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _places(text: Column, terms: Column) -> Column:
    """Spans of the whole words of ``text`` that are among ``terms``, outside of found values."""
    present = F.array_intersect(F.split(F.lower(text), r"[^\p{L}]+"), terms)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(present, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    values = F.concat(*[F.col(kind) for kind in PATTERNS])
    return F.when(F.size(present) > 0, F.filter(_located(text, pattern, _matches(text, pattern)), lambda word: ~F.exists(
        values, lambda value: (value["start"] < word["end"]) & (word["start"] < value["end"]))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with one column of spans per kind of KINDS, each by start.

    Spans are array<struct<start, end, value>> in code points, end exclusive.
    Null and empty texts have none. Repeated rows get the same spans, and other
    columns pass through unless they have a kind's name.
    """
    terms = disclosing_terms(docs)
    found = find_values(docs.drop(*KINDS, "text_hash").withColumn("text_hash", F.xxhash64("text")))
    joined = found.alias("d").join(staged(terms).alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))
                                   & (F.col("d.text_hash") == F.col("t.text_hash")), "left")
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return joined.select("d.*", F.coalesce(_places(F.col("d.text"), F.col("t.terms")), none).alias("term")).drop("text_hash")


def _labelled(kind: str) -> Column:
    return F.transform(kind, lambda span: F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("label")))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with each found value and disclosing word replaced by its kind, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first names the whole stretch.
    """
    spans = F.array_sort(F.concat(*map(_labelled, KINDS)))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    original = F.col("text")

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(original, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] >= state["at"], F.struct(
            F.concat(state["text"], kept, span["label"]).alias("text"), span["end"].alias("at"))).otherwise(
            F.struct(state["text"].alias("text"), F.greatest(state["at"], span["end"]).alias("at")))

    done = F.aggregate(spans, begin, step, lambda state: F.concat(
        state["text"], F.substring(original, state["at"] + 1, F.length(original))))
    # Other columns travel as one, so that none can clash with a kind's name.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    found = find_personal_data(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others")))
    clean = found.withColumn("text", F.when(F.size(spans) > 0, done).otherwise(original))
    return clean.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``spans`` lists kind:start:end by kind and start; ``base_sha256`` is the
    digest of the same list without disclosing words.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.array_join(F.concat(*map(_listed, PATTERNS)), ",")
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.concat(*map(_listed, KINDS)), ",").alias("spans"),
                        *[count(kind) for kind in KINDS if kind not in PATTERNS])
