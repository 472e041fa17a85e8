"""Find credentials in texts and link the parts of split ones, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwright.llm.common import let, saved, text_key

#: Kinds reported on their own, in report order: pattern, group that carries the secret, its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Kinds too common to report alone: an unlabelled secret key, and a service address with a user or port.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "endpoint": (r"""[a-z][a-z0-9+]{1,20}://[^\s/"'<>]+(?:@[^\s/"'<>]+|:[0-9]{2,5})""", 0, 1),
}
#: What a weak kind needs nearby to be reported.
PARTNERS = {"key": ("access", "endpoint"), "endpoint": ("assign", "key")}
#: Code points from start to start within which the parts of one credential lie.
SCOPE = 400
#: Matches whose places are added up in one go.
RUN = 128
_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"


def _find(text: Column, kind: str) -> Column:
    """Spans of one kind, in code points.

    Splitting by a pattern gives the text between its matches, so the lengths
    of both add up to positions.
    """
    names = [*KINDS, *WEAK]
    pattern, group, least = (KINDS | WEAK)[kind]
    none = F.array().cast(_SPANS)

    def spans(found: Column) -> Column:
        secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        parts = F.zip_with(F.zip_with(gaps, found, lambda g, f: F.struct(F.length(g).alias("gap"), F.length(f).alias("long"))), secret, lambda p, s: F.struct(p["gap"].alias("gap"), p["long"].alias("long"), F.length(s).alias("held")))

        def add(state: Column, part: Column) -> Column:
            start = state["at"] + part["gap"]
            end = start + part["long"]
            span = F.struct(start.alias("start"), F.lit(names.index(kind)).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"))
            kept = F.when(part["held"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        # Every step copies the list that it adds to, so spans are collected in short runs.
        def collect(parts: Column) -> Column:
            def run(state: Column, number: Column) -> Column:
                found = F.aggregate(F.slice(parts, number * RUN + 1, F.lit(RUN)), F.struct(state["at"].alias("at"), none.alias("spans")), add)
                return let(found, lambda f: F.struct(f["at"].alias("at"), F.concat(state["runs"], F.array(f["spans"])).alias("runs")))

            runs = F.sequence(F.lit(0), F.floor(F.size(parts) / RUN).cast("int"))
            return F.flatten(F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("runs")), run)["runs"])

        return let(parts, collect)

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, *, text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``secrets`` and ``linked``: spans (start, kind_no, end, kind) sorted by start.

    ``secrets`` holds every match of ``KINDS``. ``linked`` holds matches of
    ``WEAK`` that have a complementary part within ``scope`` code points: an
    unlabelled key near an access id or a service address, and a service
    address near an assigned secret or a key. Ends are exclusive. Null and
    empty texts have none; equal texts have equal spans; columns of the same
    names are replaced.

    Weak candidates of distinct texts are joined by bins as wide as the scope.
    Each bin keeps only the first and last start of a kind, which decides the
    test exactly without forming pairs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong = F.array_sort(F.concat(*[_find(text, kind) for kind in KINDS]))
    endpoint = F.when(text.contains("://"), _find(text, "endpoint")).otherwise(F.array().cast(_SPANS))
    found = docs.withColumns({"secrets": strong, "__endpoints": endpoint})
    partnered = (F.size("__endpoints") > 0) | F.exists("secrets", lambda s: s["kind"] == "access")
    weak = F.concat("__endpoints", F.when(partnered, _find(text, "key")).otherwise(F.array().cast(_SPANS)))
    return found.withColumns({"__weak": weak, "__text_key": text_key(text_col)}).drop("__endpoints").transform(_link, scope)


def _link(found: DataFrame, scope: int) -> DataFrame:
    parts = found.where(F.size("__weak") > 0).select("__text_key", F.concat("secrets", "__weak").alias("parts"))
    parts = saved(parts.dropDuplicates(["__text_key"]).select("__text_key", F.inline("parts")).withColumn("bin", F.floor(F.col("start") / scope)), "secret_parts")
    pairs = [(weak, partner) for weak, partners in PARTNERS.items() for partner in partners]
    needs = F.create_map(*[x for kind in PARTNERS for x in (F.lit(kind), F.array(*[F.lit(p) for p in PARTNERS[kind]]))])
    wanted = (
        parts.where(F.col("kind").isin([w for w, _ in pairs]))
        .withColumn("partner", F.explode(needs[F.col("kind")]))
        .withColumn("near", F.explode(F.array(*[F.col("bin") + d for d in (-1, 0, 1)])))
    )
    ends = parts.groupBy("__text_key", F.col("kind").alias("partner"), F.col("bin").alias("near")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    close = F.when(F.col("near") < F.col("bin"), F.col("last") >= F.col("start") - scope)
    close = close.when(F.col("near") > F.col("bin"), F.col("first") <= F.col("start") + scope).otherwise(True)
    span = F.struct("start", "kind_no", "end", "kind")
    linked = wanted.join(ends, ["__text_key", "partner", "near"]).where(close).groupBy("__text_key").agg(F.array_sort(F.collect_set(span)).alias("linked"))
    return found.drop("linked").join(linked, "__text_key", "left").withColumn("linked", F.coalesce("linked", F.array().cast(_SPANS))).drop("__text_key", "__weak")


def redact(docs: DataFrame, *, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` and ``linked`` by ``mark``; overlapping spans count as one."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(text_col), state["at"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    spans = F.array_sort(F.concat("secrets", "linked"))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda s: F.concat(s["text"], F.substring(F.col(text_col), s["at"] + 1, F.length(text_col))))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(F.col(text_col)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
