"""Find secrets in texts by regular expressions, verified only where a trigram index leaves a chance.

Each rule's expression tells which trigrams a match must hold: a query in the form "for each clause, all trigrams of one
of its alternatives". The postings of those trigrams are intersected, and the expression runs over the candidates only.
Rules without a mandatory trigram run over every text. All of it is DataFrame expressions.
"""

from __future__ import annotations

from re import _constants as op, _parser  # the parse tree of an expression
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offsetvault.llm.text import free_name


class Rule(NamedTuple):
    """A kind of secret. With ``least``, matches count only if their ``group`` has so many characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Public forms of keys and tokens.
MORE = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("hosting_token", "gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", "sk_live_[A-Za-z0-9]{24,}"),
)

_MOST = 64  # alternatives that a clause may have


def _strings(node, value) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    if node is op.LITERAL:
        return {chr(value)}
    if node is op.AT:
        return {""}
    if node is op.IN and len(value) <= 8 and all(kind is op.LITERAL for kind, _ in value):
        return {chr(x) for _, x in value}
    if node is op.SUBPATTERN:
        return _joined(value[-1])
    if node is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if node is op.MAX_REPEAT and value[1] == 1 and (once := _joined(value[2])) is not None:
        return once | {""} if value[0] == 0 else once
    return None


def _joined(nodes) -> set[str] | None:
    out = {""}
    for part in nodes:
        more = _strings(*part)
        if more is None or len(out) * len(more) > _MOST:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses of which a match meets all; a clause is met by any of its sets of trigrams (lower case). None: no trigram is sure."""
    clauses, run = [], {""}

    def close() -> None:
        sets = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(sets):
            clauses.append(sorted(sets, key=sorted))

    for part in _parser.parse(pattern):
        more = _strings(*part)
        if more is None or len(run) * len(more) > _MOST:
            close()
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    close()
    return clauses


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, kinds): the rules whose trigram query a document's text meets. docs: id, text."""
    spark = docs.sparkSession
    needs = [(rule.kind, c, a, gram, len(grams)) for rule in rules for c, clause in enumerate(trigram_query(rule.pattern)) for a, grams in enumerate(clause) for gram in sorted(grams)]
    clauses = [(rule.kind, len(trigram_query(rule.pattern))) for rule in rules if trigram_query(rule.pattern)]
    needs = spark.createDataFrame(needs, "kind string, clause int, alternative int, gram string, grams int")
    clauses = spark.createDataFrame(clauses, "kind string, clauses int")
    wanted = F.array(*(F.lit(g) for g in sorted({g for r in rules for c in trigram_query(r.pattern) for a in c for g in a})))
    # In a one-element array the lower-case text is made once for all trigrams.
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda gram: F.contains(low, gram)))[0]
    postings = docs.select("id", F.explode(held).alias("gram")).distinct()
    met = (postings.join(F.broadcast(needs), "gram").groupBy("id", "kind", "clause", "alternative", "grams").count().where("count = grams")
           .groupBy("id", "kind").agg(F.countDistinct("clause").alias("met")))
    return met.join(F.broadcast(clauses), "kind").where("met = clauses").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


_SPANS = "array<struct<start: int, end: int, counts: boolean>>"


def _found(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in a text as structs of start, order, kind and end, in characters."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counts = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least
    between = F.zip_with(F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"), counts(m).alias("counts")))
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
    placed = F.aggregate(between, F.array().cast(_SPANS), lambda done, x: F.concat(done, F.array(F.struct((last(done) + x.gap).alias("start"), (last(done) + x.gap + x["size"]).alias("end"), x.counts.alias("counts")))).cast(_SPANS))
    return F.transform(F.filter(placed, lambda s: s.counts), lambda s: F.struct(s.start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s.end.alias("end")))


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the column secrets, which replaces one of that name: an array of start, order, kind and end.

    Matches of a rule are the leftmost ones that don't overlap; those too short are dropped afterwards. Places count
    characters, the end is exclusive. The array is sorted by start, then by the order of the rules. A null or empty text
    has none. Rows with equal or null IDs are each judged by their own text.
    """
    docs = docs.drop("secrets")
    id_name, kinds_name, text_name = (free_name(docs, x) for x in ("secret_doc", "secret_kinds", "secret_text"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    kinds = candidates(docs.select(F.col(id_column).alias("id"), text.alias("text")), rules).select(F.col("id").alias(id_name), F.col("kinds").alias(kinds_name))
    joined = docs.join(kinds, docs[id_column].eqNullSafe(kinds[id_name]), "left").withColumn(text_name, text)
    none = F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>")
    parts = []
    for order, rule in enumerate(rules):
        chance = F.col(text_name).rlike(rule.pattern)
        if trigram_query(rule.pattern):
            chance = F.coalesce(F.array_contains(kinds_name, rule.kind), F.lit(False)) & chance
        parts.append(F.when(chance, _found(F.col(text_name), rule, order)).otherwise(none))
    return joined.withColumn("secrets", F.array_sort(F.concat(*parts))).drop(id_name, kinds_name, text_name)


def listed(secrets: Column) -> Column:
    """Secrets as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the number of secrets of the three base kinds, a hash of their places, and all places."""
    docs = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE]
    return docs.select("doc_id", *counts, F.sha2(listed(of(*(r.kind for r in BASE))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
