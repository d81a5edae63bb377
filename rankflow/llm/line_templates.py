"""Dropping boilerplate lines by their log templates.

A line is parsed down a tree of fixed depth: its number of tokens, its leading
tokens, then its remaining tokens in four equal runs.  Fields that vary are
generalised on the way.  Whatever follows a digit within a token is always a
variable field, and in lines of eight tokens or more one of the four runs may
vary as a whole.  A leaf of the tree is a template, and at least three quarters
of the tokens of each are constant.

A template recurs if it stands in at least ``min_spread`` texts that differ in
the rest of their lines.  Equal texts count once, however many copies there are.
Texts that are almost equal don't make each other's lines boilerplate either: a
text's surroundings are represented by one of its rarest lines, and a template's
texts must show many such lines, in number and in proportion.  The line taken
leaves out the rarest tenth, so that copies with a few changed lines still count
as copies, while a text of up to ten lines needs only one of its own.

Only DataFrame functions are used.  Counts are combined before they are
shuffled, so a line that most documents share costs no more than others.  All
counts that decide are exact, and only templates that stand in ``min_spread``
lines or more take part in them.

Null and empty texts stay as they are, with 0 lines dropped.  Blank lines and
lines of variable fields only are never dropped.  A document keeps its row even
if all its lines go; its text is then empty.  Columns named like those added
here (``n_lines``, ``n_dropped``) are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import written

LEADING = 4
RUNS = 4


def _masked_lines(text: Column) -> Column:
    """Lines of a text, with ``*`` in place of each variable field."""
    return F.split(F.regexp_replace(text, r"[0-9]\S*", "*"), "\n")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _templates(line: Column) -> Column:
    """Hashes of the templates that a masked line matches (an array, empty for lines never dropped)."""

    def parts(tokens: Column) -> Column:
        """Number of tokens, then a hash of the leading tokens and of each run of the rest."""
        n = F.size(tokens)
        cuts = [F.lit(0), *[F.floor((n - LEADING) * run / RUNS).cast("int") + LEADING for run in range(RUNS + 1)]]
        runs = [F.xxhash64(F.slice(tokens, a + 1, b - a)) for a, b in zip(cuts[:-1], cuts[1:])]
        return F.when(n < LEADING + RUNS, F.array(n.cast("long"), F.xxhash64(tokens))).otherwise(
            F.array(n.cast("long"), *runs)
        )

    def leaves(path: Column) -> Column:
        general = [
            F.xxhash64(*[F.lit("*") if k == run else path[k] for k in range(RUNS + 2)]) for run in range(2, RUNS + 2)
        ]
        return F.when(F.size(path) == 2, F.array(F.xxhash64(path))).otherwise(F.array(F.xxhash64(path), *general))

    constant = line.rlike(r"(^|\s)[^*\s]+(\s|$)")
    return F.when(constant, _bind(_bind(F.split(F.trim(line), " "), parts), leaves)).otherwise(
        F.array().cast("array<bigint>")
    )


def _surroundings(texts: DataFrame) -> DataFrame:
    """For each ``text`` with its distinct ``lines``, two of its rarest lines (``rare``), as hashes."""
    each = texts.select("text", F.explode("lines").alias("line"))
    common = each.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    known = each.join(common, "line").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("n", "line"))).alias("common"))
    shared = F.coalesce(F.col("common")["line"], F.array().cast("array<bigint>"))
    rarest_first = F.concat(F.sort_array(F.array_except("lines", shared)), shared)
    after = F.floor((F.size("lines") - 1) / 10).cast("int")
    return texts.join(known, "text", "left").select("text", F.slice(rarest_first, after + 1, 2).alias("rare"))


def recurring_templates(found: DataFrame, texts: DataFrame, min_spread: int = 8, min_share: float = 0.4) -> DataFrame:
    """``template`` hashes that recur across texts.

    ``found`` has a row ``text, line, template`` for each line that may recur,
    and ``texts`` the distinct ``lines`` of each ``text``, all as hashes.
    ``min_share`` is the least number of different surroundings for each text
    that has the template.
    """
    others = F.when(F.col("rare")[0] != F.col("line"), F.col("rare")[0]).otherwise(F.get("rare", F.lit(1)))
    return (
        found.select("text", "line", "template").distinct().join(_surroundings(texts), "text")
        .select("template", "text", others.alias("others"))
        .groupBy("template").agg(F.count_distinct("text").alias("texts"), F.count_distinct("others").alias("spread"))
        .filter((F.col("spread") >= min_spread) & (F.col("spread") >= min_share * F.col("texts")))
        .select("template")
    )


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", min_spread: int = 8, min_share: float = 0.4) -> DataFrame:
    """``docs`` without recurring lines, with ``n_lines`` (before) and ``n_dropped``.

    Equal texts are treated alike, whatever their ids.
    """
    docs = docs.drop("n_lines", "n_dropped")
    masked = docs.filter(F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("text"), _masked_lines(F.col(text_col)).alias("lines")
    )
    often = written(
        masked.select(F.explode("lines").alias("line")).select(F.explode(_templates(F.col("line"))).alias("template"))
        .groupBy("template").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_spread).select("template"),
        "line-templates",
    )
    candidates = written(
        masked.select("text", F.posexplode("lines").alias("at", "line"))
        .select("text", "at", F.xxhash64("line").alias("line"), F.explode(_templates(F.col("line"))).alias("template"))
        .join(often, "template"), "line-templates",
    )
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    texts = written(masked.select("text", hashes.alias("lines")).groupBy("text").agg(F.first("lines").alias("lines")),
                    "line-templates")
    recurring = written(recurring_templates(candidates, texts, min_spread, min_share), "line-templates")
    found = candidates.join(recurring, "template").groupBy(F.col("text").alias("key")).agg(F.collect_set("at").alias("drop"))
    parts = F.split(f"doc.{text_col}", "\n")
    kept = F.array_join(F.filter(parts, lambda line, at: ~F.array_contains("drop", at)), "\n")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text_col).alias("key")).join(found, "key", "left")
    return rows.select(
        *[F.when(F.col("drop").isNull(), F.col(f"doc.{c}")).otherwise(kept).alias(c) if c == text_col else f"doc.{c}"
          for c in docs.columns],
        F.when(F.col(f"doc.{text_col}").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.coalesce(F.size("drop"), F.lit(0)).alias("n_dropped"),
    )
