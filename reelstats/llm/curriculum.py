"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over training time t in [0, 1], given at evenly
spaced times and linear between them.  Integrating it gives the share of the source's
words wanted by any time; inverting that integral turns a document's place in its
source's word stream into its training position.  A range sort by position interleaves
the sources as the schedule asks.

Within a source documents come in a fixed pseudo-random order.  A source smaller than its
target repeats: whole passes first, then as many words again as are missing.  A source
larger than its target stops when the target is reached, so at most one document of each
source is taken in part.

Null texts have size 0 and null sources form a source of their own.  Of repeated ids each
row counts for itself.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.shared import if_small, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3

# Weight over time of each source, repeating like the weights: the heaviest sources
# fade, the lightest grow towards the end.
SCHEDULES = ((1.25, 1.0, 0.75), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))

# Uses of documents, a few numbers each, that may be broadcast.
USE_ROWS = 400_000

# Documents whose running sum one task takes at a time.
RUN_ROWS = 4096


def cycled(values: Sequence, place: Column) -> Column:
    """The value of the 1-based ``place`` in an endless repetition of ``values``."""
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(place - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add place, weight and target to (source, source_size, documents).

    Targets share the sum of all sizes by weight, capped at ``most_repeats`` times the
    source's size; what a capped source leaves is shared again.  With sources ordered by
    cap per weight, the capped ones come first, and the final level is the largest of
    the levels found by capping the first k of them.  One row per source meets here.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_cap = Window.orderBy("ratio", "place")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.select("*", F.row_number().over(by_name).alias("place"))
    capped = (placed.withColumn("weight", cycled([float(w) for w in weights], F.col("place")))
              .withColumn("cap", F.col("source_size") * float(most_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .drop("cap", "ratio", "level"))


def training_time(share: Column, schedule: Sequence[float]) -> Column:
    """The time by which a source with this schedule has given ``share`` of its words."""
    width = 1.0 / (len(schedule) - 1)
    areas = [(a + b) / 2 * width for a, b in zip(schedule, schedule[1:])]
    total, done, found = sum(areas), 0.0, None
    for k, (a, b, area) in enumerate(zip(schedule, schedule[1:], areas)):
        rest = F.greatest(share * total - done, F.lit(0.0))
        root = a + F.sqrt(F.greatest(a * a + 2 * rest * ((b - a) / width), F.lit(0.0)))
        time = k * width + F.when(root > 0, F.least(2 * rest / root, F.lit(width))).otherwise(0.0)
        done += area
        found = F.when(share * total <= done, time) if found is None else found.when(share * total <= done, time)
    return found.otherwise(1.0)


def plan_curriculum(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
                    most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per document in training order of its first use.

    Columns: doc_id, source, size (words), source_size, target, taken (words used, repeats
    counted), whole (full uses), part (words of one more use) and positions (the time in
    [0, 1] of each use; empty if unused, which sorts last).
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).alias("text"), F.col(source).alias("source"))
    return plan_rows(rows, weights, schedules, most_repeats).drop("row")


def plan_rows(rows: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
              most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The plan of ``rows`` (row, doc_id, text, source), with the key ``row`` of each as a further column."""
    sized = written(rows.select("row", "doc_id", "source",
                                F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                F.xxhash64("doc_id").alias("draw")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = written(source_targets(totals, weights, most_repeats), "targets")
    runs = F.ceil(F.col("documents") / RUN_ROWS)
    dealt = (sized.alias("d").join(if_small(targets.withColumnRenamed("source", "name")),
                                   F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("run", F.pmod("draw", runs)))
    # Words before each run of a source, then before each document of the run.
    earlier = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("place", "run").agg(F.sum("size").alias("words"))
               .select("place", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    above = (Window.partitionBy("place", "run").orderBy("draw", "doc_id", "row")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.join(offsets, ["place", "run"])
              .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(above), F.lit(0)))
              .withColumn("whole", F.when(F.col("source_size") > 0,
                                          F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
              .withColumn("more", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
              .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("more") - F.col("start")))))
    uses = F.when(F.col("size") > 0, F.col("whole") + (F.col("part") > 0).cast("long")).otherwise(0)

    def position(k: Column) -> Column:
        share = (k * F.col("source_size") + F.col("start")) / F.col("target")
        found = F.lit(None).cast("double")
        for n, schedule in enumerate(schedules):
            found = F.when(F.pmod(F.col("place") - 1, F.lit(len(schedules))) == n,
                           training_time(share, schedule)).otherwise(found)
        return found

    times = F.when(uses > 0, F.transform(F.sequence(F.lit(0).cast("long"), uses - 1), position)
                   ).otherwise(F.array().cast("array<double>"))
    return (placed.select("row", "doc_id", "source", "size", "source_size", "target",
                          (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
                          "whole", "part", times.alias("positions"))
            .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to and including its ``count``-th word and the space after it."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    lead = F.regexp_like(text, F.lit(r"^[\x20\x09-\x0D]")).cast("int")
    return F.array_join(F.slice(pieces, 1, (count + lead).cast("int")), "")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                **options) -> DataFrame:
    """The training stream: ``docs`` with each use of a document as a row, in training order.

    A use in part keeps the first words only.  Each row follows its own plan, also among
    rows that share an id or have none.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    field = lambda name: F.col(f"doc.`{name}`")
    plan = plan_rows(rows.select("row", field(doc_id).alias("doc_id"), field(text).alias("text"),
                                 field(source).alias("source")), **options)
    uses = plan.select("row", "whole", "part", F.posexplode("positions").alias("use", "position"))
    cut = F.when(F.col("use") >= F.col("whole"), first_words(field(text), F.col("part")))
    return (rows.join(if_small(written(uses, "uses"), USE_ROWS), "row")
            .withColumn("key", field(doc_id))
            .withColumn("doc", F.col("doc").withField(f"`{text}`", F.coalesce(cut, field(text))))
            .repartitionByRange("position", "key").sortWithinPartitions("position", "key").select("doc.*"))
