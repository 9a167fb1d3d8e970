"""Personal identifiers by rules and by bootstrapped context patterns, in DataFrame functions only.

Strict rules find e-mail addresses, IP addresses, card and phone numbers. These seeds induce lexical
patterns: the one or two words before an identifier. Patterns and identifier-like words (those with a
digit or an @) form a graph, scored in turns: a pattern is as trustworthy as the share of its distinct
words known to be of one kind, and a word as the noisy-or of its patterns. Words that only
trustworthy patterns lead to are added as identifiers of that kind. Rule matches always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import cut, read_table

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Kinds in output order. A guard (\\G or a look-behind) only skips starts inside a run of characters
# whose first start has failed, which keeps very long runs linear; it changes no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKER = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # a text without it has no match
_WORD = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array of (start, end, value), in code points, end exclusive.

    The text between matches gives the positions: each match starts after all earlier pieces.
    """
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    state = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    return F.aggregate(pairs, state, step, lambda acc: acc["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def rule_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind; a failing match is dropped without a retry. NULL gives an empty array."""
    has = text.contains(MARKER[kind]) & (text.rlike("[0-9]") if kind != "email" else F.lit(True))
    found = F.filter(find_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(has, found).otherwise(F.array().cast(_SPANS))


def _contexts(text: Column, start: Column) -> Column:
    """The word and the two words before a position, lower-cased; empty at the beginning of a text."""
    before = F.lower(F.substring(text, F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80))))
    return F.filter(F.array(F.regexp_extract(before, r"(\S+)\s+$", 1), F.regexp_extract(before, r"(\S+\s+\S+)\s+$", 1)),
                    lambda c: c != "")


def identifiers(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns, ``rules`` (kind -> spans) and ``words``, other identifier-like words.

    ``words`` holds (start, end, value, contexts) of words with a digit or @ that no rule match touches;
    contexts of rule matches are in ``seeds`` as (kind, value, contexts).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*keep, body.alias("_text"),
                        *[rule_spans(body, k).alias(f"_{k}") for k in PATTERNS])
    every = F.concat(*[F.col(f"_{k}") for k in PATTERNS])
    # Patterns matter only where there is something to find; most texts have neither digits nor @.
    words = F.filter(find_spans(F.col("_text"), _WORD), lambda w: ~F.exists(
        every, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    words = F.transform(words, lambda w: F.struct(w["start"], w["end"], w["value"],
                                                  _contexts(F.col("_text"), w["start"]).alias("contexts")))
    kind_of = "array<struct<start:int,end:int,value:string,contexts:array<string>>>"

    def seeds_of(kind: str) -> Column:
        return F.transform(F.col(f"_{kind}"), lambda s: F.struct(
            F.lit(kind).alias("kind"), s["value"].alias("value"),
            _contexts(F.col("_text"), s["start"]).alias("contexts")))

    return found.select(
        *keep, *[F.transform(F.col(f"_{k}"), lambda s: F.struct(s["start"], s["end"])).alias(k) for k in PATTERNS],
        F.concat(*map(seeds_of, PATTERNS)).alias("seeds"),
        F.when(F.col("_text").rlike("[0-9@]"), words).otherwise(F.array().cast(kind_of)).alias("words"))


def trusted_words(found: DataFrame, rounds: int = 3, least_support: float = 5.0, trust: float = 0.8) -> DataFrame:
    """Words that trustworthy patterns lead to: (value, kind, score).

    A pattern needs the weight of ``least_support`` distinct identifiers of one kind and a share of
    at least ``trust`` (one unknown word is added to every pattern); a word needs a score of ``trust``.
    The graph holds distinct (pattern, value) pairs, so copies of a document count once.
    """
    seeds = found.select(F.explode("seeds").alias("s")).select("s.kind", "s.value", F.explode("s.contexts").alias("pattern"))
    words = found.select(F.explode("words").alias("w")).select(
        F.lit(None).cast("string").alias("kind"), "w.value", F.explode("w.contexts").alias("pattern"))
    graph = cut(seeds.union(words).distinct(), "pattern-graph")
    known = graph.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = graph.groupBy("pattern").agg(F.countDistinct("value").alias("n"))
    open_words = graph.where("kind is null").select("value", "pattern")
    guessed = None
    for _ in range(rounds):
        scored = known if guessed is None else known.union(guessed)
        patterns = (graph.select("value", "pattern").distinct().join(scored, "value").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("weight")).join(sizes, "pattern")
                    .withColumn("trust", F.col("weight") / (F.col("n") + 1))
                    .where((F.col("weight") >= least_support) & (F.col("trust") >= trust)))
        guessed = cut(open_words.join(patterns, "pattern").groupBy("value", "kind").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")), "word-scores")
    # A word led to by patterns of several kinds takes the best one.
    return guessed.where(F.col("score") >= trust).groupBy("value").agg(
        F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def _listed(spans: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans, by kind and then start, joined by commas."""
    def entries(kind: str) -> Column:
        return F.transform(F.array_sort(spans[kind]), lambda x: F.concat_ws(
            ":", F.lit(kind), x["start"].cast("string"), x["end"].cast("string")))

    return F.array_join(F.concat(*map(entries, spans)), ",")


def find_personal_data(docs: DataFrame, ids: list[str], text: str = "text") -> DataFrame:
    """Per row: ``ids``, rule spans per kind (``email``, ``ip``, ``card``, ``phone``) and ``added`` (kind, start, end).

    Every row stays, also repeated ones. A NULL or empty text has no spans. An empty table gives an
    empty result.
    """
    keyed = docs.select(*ids, F.col(text).alias("_body")).withColumns({
        "_row": F.xxhash64(*ids, "_body"), "_row2": F.xxhash64("_body", F.lit("row"), *ids)})
    found = cut(identifiers(keyed, [*ids, "_row", "_row2"], "_body"), "identifiers")
    occurrences = found.select("_row", "_row2", F.explode("words").alias("w")).select(
        "_row", "_row2", "w.start", "w.end", "w.value").distinct()
    added = occurrences.join(trusted_words(found), "value").groupBy("_row", "_row2").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(added, ["_row", "_row2"], "left").select(
        *ids, *PATTERNS, F.coalesce("added", empty).alias("added"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the rule spans, and all spans listed."""
    found = find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    rules = {k: F.col(k) for k in PATTERNS}

    def with_added(kind: str) -> Column:
        mine = F.filter("added", lambda a: a["kind"] == kind)
        return F.concat(F.col(kind), F.transform(mine, lambda a: F.struct(a["start"], a["end"])))

    every = {k: with_added(k) for k in PATTERNS}
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(_listed(rules), 256).alias("base_sha256"), _listed(every).alias("spans"))
