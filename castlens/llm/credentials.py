"""Credentials in texts, told from copied examples by how many owners hold them.

Patterns find candidates. A value that stands in the texts of many owners is an example from a manual
or a template, and so is one in many repositories of one owner; any other may be live. Candidates are counted over the whole
corpus by a hash of their value: distinct repositories and distinct owners, combined before they are
shuffled. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.sources.tables import read_table

#: Kind, pattern, the group that holds the secret value, and the least length of that value.
BASE_KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Formats of issued keys. They count only if one owner alone has the value, in few repositories.
ISSUED_KINDS = [
    ("issued", r"\b(?:gh[opsu]_|glpat-|xox[abprs]-|[rs]k_live_|npm_|pypi-|SG\.|AIza)[A-Za-z0-9_.-]{16,}", 0, 20),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    # The header is the place; the value is what follows it up to the next dashes.
    ("private", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?=([\s\S]*?)(?:-----|\z))", 1, 20),
]
KINDS = BASE_KINDS + ISSUED_KINDS
#: Repositories of its one owner that a live credential stands in, at most; an example is copied into more.
MOST_REPOSITORIES = 10
#: Distinct characters that a random value has at least.
LEAST_CHARACTERS = 6
#: Matches whose lengths are summed at once to find the places of later ones.
_CHUNK = 256


def _key_body(value: Column) -> Column:
    """The encoded lines of a private key, however they are broken, indented or quoted."""
    return F.array_join(F.regexp_extract_all(F.regexp_replace(value, r"\\+[nr]", " "), F.lit("[A-Za-z0-9+/=]{16,}"), F.lit(0)), "")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _total(sizes: Column, first: Column, n: Column) -> Column:
    return F.aggregate(F.slice(sizes, first + 1, n), F.lit(0), lambda a, b: a + b)


def _running(sizes: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` with a function that gives the sum of the first i sizes, from the sums of whole chunks."""
    chunks = F.sequence(F.lit(0), F.floor(F.size(sizes) / _CHUNK).cast("int"))
    upto = lambda sums: lambda i: F.get(sums, F.floor(i / _CHUNK).cast("int")) + _total(sizes, i - i % _CHUNK, i % _CHUNK)
    totals = F.transform(chunks, lambda k: _total(sizes, k * _CHUNK, F.lit(_CHUNK)))
    return _bound(totals, lambda t: _bound(F.transform(chunks, lambda k: _total(t, F.lit(0), k)), lambda sums: body(upto(sums))))


def _matches(text: Column, rank: int) -> Column:
    """All matches of one kind: start, rank, end, and a hash of the value, in characters from 0.

    The text between matches comes from splitting at the same pattern, which gives the positions.
    """
    kind, pattern, group, least = KINDS[rank]
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    values = F.transform(values, _key_body) if kind == "private" else values

    def match(parts: Column, before: Column, value: Column, i: Column) -> Column:
        start = before + F.get(parts["between"], i)
        varied = F.size(F.array_distinct(F.split(value, ""))) >= LEAST_CHARACTERS
        return F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.get(parts["whole"], i)).alias("end"),
            F.length(value).alias("size"), F.xxhash64(value).alias("value"), varied.alias("varied"),
        )

    def placed(parts: Column) -> Column:
        steps = F.zip_with(parts["between"], parts["whole"], lambda a, b: a + F.coalesce(b, F.lit(0)))
        return _bound(steps, lambda sizes: _running(sizes, lambda upto: F.transform(parts["values"], lambda v, i: match(parts, upto(i), v, i))))

    parts = F.struct(between.alias("between"), whole.alias("whole"), values.alias("values"))
    return F.filter(_bound(parts, placed), lambda m: m["size"] >= least)


def spans_text(spans: Column) -> Column:
    """"kind:start:end" of each span, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.concat_ws(",", F.transform(F.sort_array(spans), lambda m: F.concat_ws(":", F.element_at(names, m["rank"] + 1), m["start"], m["end"])))


def find_credentials(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repository_column: str = "doc_id", owner_column: str = "source"
) -> DataFrame:
    """Find credentials in every text and tell those that a single owner has in few repositories.

    Returns per row the id and two arrays of spans (start, rank in ``KINDS``, end, size, value hash,
    varied): ``found``, all matches of ``BASE_KINDS`` and the ``ISSUED_KINDS`` held by one owner in up
    to ``MOST_REPOSITORIES`` repositories; and ``live``, those of ``found`` held so that look random. Null and empty texts have
    none. For rows without an owner, each repository is its own; those without a repository count as one.
    Repeated rows and null ids each keep their row. Other columns are ignored.
    """
    text = F.col(text_column)
    anything = text.rlike("|".join(f"(?:{pattern})" for _, pattern, *_ in KINDS))
    nothing = F.filter(_matches(F.lit(""), 0), lambda m: F.lit(False))
    matches = F.when(anything, F.concat(*[_matches(text, rank) for rank in range(len(KINDS))])).otherwise(nothing)
    scanned = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text, F.col(id_column), F.col(owner_column)).alias("version"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.concat(F.lit("owner "), F.col(owner_column).cast("string")), F.concat(F.lit("repository "), F.col(repository_column).cast("string")), F.lit("")).alias("owner"),
        F.coalesce(matches, nothing).alias("matches"),
    ).checkpoint()

    candidates = scanned.select("id", "version", "repository", "owner", F.explode("matches").alias("match"))
    by_place = candidates.groupBy(F.col("match.value").alias("value"), "owner", "repository").agg(F.count("*").alias("n"))
    by_owner = by_place.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    owned = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    owned = owned.where((F.col("owners") == 1) & (F.col("repositories") <= MOST_REPOSITORIES))
    # Equal rows have equal matches, which count once.
    single = candidates.join(owned, F.col("match.value") == owned["value"], "left_semi").groupBy("version").agg(F.collect_set("match").alias("single"))
    alone = F.coalesce("single", nothing)
    found = F.concat(F.filter("matches", lambda m: m["rank"] < len(BASE_KINDS)), F.filter(alone, lambda m: m["rank"] >= len(BASE_KINDS)))
    return scanned.join(single, "version", "left").select(
        F.col("id").alias(id_column), F.sort_array(found).alias("found"), F.sort_array(F.filter(alone, lambda m: m["varied"])).alias("live")
    )


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, their places, and how many may be live.

    A document is a repository here, and its source the owner.
    """
    found = find_credentials(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda m: m["rank"] < len(BASE_KINDS))
    ranks = F.transform("found", lambda m: m["rank"])
    counts = [F.size(F.array_remove(ranks, rank)) for rank in range(len(BASE_KINDS))]
    counts = [(F.size("found") - others).cast("long").alias(f"n_{kind}") for others, (kind, *_) in zip(counts, BASE_KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"), F.size("live").cast("long").alias("n_live")
    )
