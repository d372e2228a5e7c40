"""Find secrets in whole texts and tell live-looking ones from widely copied examples.

Assigned values, access keys and long hexadecimal strings are always reported. Other random-looking
tokens are reported only if they look owner-specific: a corpus-wide count of the distinct
repositories and owners that hold each value separates credentials, which few share, from examples
and identifiers, which many copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.scratch import stored

# Kinds in report order: pattern, group that holds the secret value, least length of that value, and
# what the value must contain. Patterns take a run of characters once, however long it is.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8, ()),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, ()),
    "hex": (r"[0-9a-f]{32,}", 0, 32, ()),
    "token": (r"\b[A-Za-z0-9_-]{20,}+", 0, 20, ("[0-9]", "[a-z]", "[A-Z]")),
}
ALWAYS = 3
MOST_OWNERS = 2
MASK = "[secret]"
_CHUNK = 256


def _starts(lengths: Column) -> Column:
    """Running totals before each entry, in chunks so that cost stays near linear."""
    def totals(values, first):
        return F.aggregate(
            values, F.struct(first.alias("next"), F.array().cast("array<int>").alias("seen")),
            lambda acc, n: F.struct((acc["next"] + n).alias("next"),
                                    F.concat(acc["seen"], F.array(acc["next"])).alias("seen")))["seen"]

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _CHUNK).cast("int")),
                         lambda i: F.slice(lengths, i * _CHUNK + 1, _CHUNK))
    sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, n: a + n))
    return F.flatten(F.zip_with(chunks, totals(sums, F.lit(0)), totals))


def _spans_of(text: Column, kind: int, pattern: str, group: int, least: int, holds: tuple[str, ...]) -> Column:
    gaps = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    lengths = F.transform(matches, lambda s: F.length(s))
    for part in holds:
        values = F.transform(values, lambda v: F.when(v.rlike(part), v).otherwise(""))
    # Text before match i and match i itself: each total is where the gap after match i begins.
    starts = _starts(F.zip_with(gaps, lengths, lambda gap, n: gap + F.coalesce(n, F.lit(0))))
    spans = F.zip_with(
        F.arrays_zip(lengths.alias("n"), values.alias("v")), F.slice(starts, F.lit(2), F.size(matches)),
        lambda m, stop: F.struct((stop - m["n"]).alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"),
                                 F.length(m["v"]).alias("size"), F.xxhash64(m["v"]).alias("value")))
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["size"] >= least))


def find_spans(text: Column) -> Column:
    """All candidate spans of a text: array of (start, kind, stop, size, value), by start, then kind.

    Positions count code points; ``kind`` is the position in :data:`KINDS` and ``value`` a hash of
    the secret. Matches of one kind do not overlap; matches with too short a value are dropped.
    """
    found = [_spans_of(text, kind, *rule) for kind, rule in enumerate(KINDS.values())]
    empty = F.array().cast("array<struct<start:int,kind:int,stop:int,size:int,value:bigint>>")
    return F.array_sort(F.concat(*[F.coalesce(f, empty) for f in found]))


def scan(docs: DataFrame, repository: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``base`` and ``spans``.

    ``base`` are the spans of the kinds that are always reported; ``spans`` adds the random-looking
    tokens held by at most ``most_owners`` owners and outside the base spans. Every span carries
    the number of ``owners`` of its value. The owner of a repository is the part of its name before
    the first slash; a null repository is one of its own. A null text has no spans. Repeated rows
    each get their result. The result also has ``text_hash``, which tells texts with equal ids apart.
    """
    name = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    found = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), name.alias("repository"),
        find_spans(F.coalesce("text", F.lit(""))).alias("found"),
        F.monotonically_increasing_id().alias("row")), "secret-candidates")
    each = found.where(F.size("found") > 0).select("row", "repository", F.explode("found").alias("span"))
    owners = (each.groupBy(F.col("span.value").alias("value"), "repository").agg(F.lit(1).alias("one"))
              .groupBy("value", F.substring_index("repository", "/", 1).alias("owner"))
              .agg(F.count("*").alias("repositories"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(owners, F.col("span.value") == F.col("value"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.stop", "owners", "repositories"))).alias("judged")))
    nothing = F.array().cast("array<struct<start:int,kind:int,stop:int,owners:bigint,repositories:bigint>>")
    rows = (found.join(judged, "row", "left").withColumn("judged", F.coalesce("judged", nothing))
            .withColumn("base", F.filter("judged", lambda s: s["kind"] < ALWAYS)))
    added = F.filter("judged", lambda s: (s["kind"] >= ALWAYS) & (s["owners"] <= most_owners) & ~F.exists(
        "base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    return rows.select("doc_id", "text_hash", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span (ordered by start) replaced by a placeholder; overlapping ones share one."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["stop"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(MASK)))
            .otherwise(acc["out"]).alias("out")))
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substr(text, done["at"] + 1))).otherwise(text)
