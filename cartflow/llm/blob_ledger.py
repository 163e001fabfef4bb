"""Scan texts for secrets with a ledger of what has been scanned.

Every version of a text is addressed by its content (SHA-256), so equal texts under any path are one
blob. The ledger remembers which blobs each version of each rule has seen. A run scans only blobs
that are new, or for which a rule is new or changed, and joins the findings back to all paths.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm.tables import free_name, store

#: Columns of the ledger.
LEDGER = {"blob": "string", "rule": "string", "version": "int", "spans": "array<struct<start:int,stop:int>>"}

#: Matches that are gathered before they join the others of a text.
BLOCK = 128
#: Characters of a page, the unit in which long texts are cut up.
PAGE = 1000


@dataclass(frozen=True)
class Rule:
    """A pattern for secrets. Of its matches those count whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    #: A pattern that every match holds and that is quicker to look for.
    hint: str | None = None


#: Assigned passwords and keys, cloud access keys, and long hexadecimal numbers.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24, hint="[0-9a-f]{24}"),
)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, although lambdas inside ``use`` need it many times."""
    return F.get(F.transform(F.array(value), use), 0)


def _walk(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through ``items`` and gather what each one gives: (at, found), with ``found`` an array of ``kind``.

    ``step(at, item)`` returns the next ``at`` and an array to add. Adding to an array copies it, so
    results gather in blocks first, which keeps the time nearly linear.
    """
    gathered = lambda at, found: F.struct(at.alias("at"), found.alias("found"))
    nothing = F.array().cast(f"array<{kind}>")

    def one(seen: Column, item: Column) -> Column:
        at, found = step(seen["at"], item)
        return gathered(at, F.concat(seen["found"], found))

    def block(every: Column) -> Callable[[Column, Column], Column]:
        def add(seen: Column, number: Column) -> Column:
            part = F.aggregate(F.slice(every, number * BLOCK + 1, BLOCK), gathered(seen["at"], nothing), one)
            return _once(part, lambda p: gathered(p["at"], F.concat(seen["found"], F.array(p["found"]))))

        return add

    def walked(every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(every) / BLOCK).cast("int"))
        blocks = F.aggregate(numbers, gathered(start, F.array().cast(f"array<array<{kind}>>")), block(every))
        return _once(blocks, lambda all_: gathered(all_["at"], F.flatten(all_["found"])))

    return _once(items, walked)


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches ``text``: (start, stop) in characters, leftmost first, without overlaps.

    Splitting at the pattern gives the pieces between its matches, so a match starts after all pieces
    and matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = _once(
        matches,
        lambda hits: F.zip_with(
            F.zip_with(
                F.slice(F.split(text, rule.pattern, -1), 1, F.size(hits)),
                hits,
                lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")),
            ),
            measured,
            lambda step, part: F.struct(step["gap"].alias("gap"), step["hit"].alias("hit"), F.length(part).alias("part")),
        ),
    )
    kind = "struct<start:int,stop:int>"
    nothing = F.array().cast(f"array<{kind}>")

    def add(at: Column, step: Column) -> tuple[Column, Column]:
        start = at + step["gap"]
        stop = start + step["hit"]
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return stop, F.when(step["part"] >= rule.least, span).otherwise(nothing)

    found = _walk(steps, F.lit(0), add, kind)["found"]
    return F.when(text.rlike(rule.hint or rule.pattern), found).otherwise(nothing)


def _pair(rule: Rule | None = None) -> Column:
    """A rule's name and version as they stand in the ledger."""
    name, version = (F.lit(rule.name), F.lit(rule.version)) if rule else (F.col("rule"), F.col("version"))
    return F.struct(name.alias("rule"), version.alias("version"))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items()])


def scan_new(versions: DataFrame, text: str, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger entries for the texts of ``versions``: one for each blob and rule version not in ``ledger``.

    Null texts count as empty. A blob is scanned once however many rows share it.
    """
    wanted = F.array(*[_pair(r) for r in rules])
    done = ledger.select("blob", _pair().alias("pair")).groupBy("blob").agg(F.collect_set("pair").alias("done"))
    texts = versions.select(F.coalesce(text, F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    # Copies of a text meet after each task has dropped its own.
    blobs = texts.dropDuplicates(["blob"]).join(done, "blob", "left")
    due = F.array_except(wanted, F.coalesce("done", F.array().cast("array<struct<rule:string,version:int>>")))
    unseen = blobs.withColumn("due", due).filter(F.size("due") > 0)
    entries = [
        F.when(
            F.array_contains("due", _pair(r)),
            F.struct(_pair(r).alias("rule"), spans(F.col("text"), r).alias("spans")),
        )
        for r in rules
    ]
    return unseen.select(
        "blob", F.explode(F.array_compact(F.array(*entries))).alias("entry")
    ).select("blob", "entry.rule.*", "entry.spans")


def find_secrets(
    versions: DataFrame, text: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """``versions`` with an array ``secrets`` (start, kind, stop) by start and rule order; and the grown ledger.

    Every row of ``versions`` stays, copies and rows without text included, and keeps its columns; a
    column ``secrets`` would be replaced. The ledger (blob, rule, version, spans) goes into the next run.
    """
    ledger = empty_ledger(versions.sparkSession) if ledger is None else ledger
    grown = ledger.unionByName(store(scan_new(versions, text, ledger, rules), "ledger"))
    order = {r.name: k for k, r in enumerate(rules)}
    current = F.array(*[_pair(r) for r in rules])
    hits = grown.filter((F.size("spans") > 0) & F.array_contains(current, _pair()))
    rank = F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), F.col("rule"))
    hits = hits.select("blob", rank.alias("rank"), F.col("rule").alias("kind"), F.explode("spans").alias("span"))
    one = F.struct(F.col("span.start").alias("start"), "rank", "kind", F.col("span.stop").alias("stop"))
    found = hits.groupBy("blob").agg(F.sort_array(F.collect_list(one)).alias("secrets"))
    kept = versions.drop("secrets")
    blob = free_name(kept, "blob")
    joined = kept.withColumn(blob, F.sha2(F.coalesce(text, F.lit("")), 256)).join(
        found.withColumnRenamed("blob", blob), blob, "left"
    )
    plain = F.transform(
        "secrets", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"))
    )
    none = F.array().cast("array<struct<start:int,kind:string,stop:int>>")
    return joined.select(*kept.columns, F.coalesce(plain, none).alias("secrets")), grown


def mask_secrets(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` of :func:`find_secrets` with each secret in ``text`` replaced by ``<kind>``, and without ``secrets``.

    Where secrets overlap, the one that starts first names the mask, and what sticks out of it is masked too.
    """
    kind = "struct<start:int,stop:int,mark:string>"  # text to keep, and the mask behind it

    def add(at: Column, s: Column) -> tuple[Column, Column]:
        mark = F.concat(F.lit("<"), s["kind"], F.lit(">"))
        kept = F.array(F.struct(at.alias("start"), s["start"].alias("stop"), mark.alias("mark")))
        return F.greatest(at, s["stop"]), F.when(s["start"] >= at, kept).otherwise(F.array().cast(f"array<{kind}>"))

    def cut(pages: Column, start: Column, stop: Column) -> Column:
        """Characters of a text in pages; only the pages they lie on are touched."""
        first = F.floor(start / PAGE).cast("int")
        touched = F.slice(pages, first + 1, F.floor(stop / PAGE).cast("int") - first + 1)
        return F.substring(F.array_join(touched, ""), start - first * PAGE + 1, stop - start)

    def masked(pages: Column, walked: Column) -> Column:
        pieces = F.transform(walked["found"], lambda p: F.concat(cut(pages, p["start"], p["stop"]), p["mark"]))
        return F.concat(F.array_join(pieces, ""), cut(pages, walked["at"], F.length(F.col(text))))

    pages = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    walked = _walk(F.col("secrets"), F.lit(0), add, kind)
    out = _once(pages, lambda p: _once(walked, lambda w: masked(p, w)))
    return rows.withColumn(text, F.when(F.size("secrets") > 0, out).otherwise(F.col(text))).drop("secrets")
