"""Curated tables, monthly ratings, title activity and genre nodes kept current from a vote stream.

Structured Streaming holds the sums of every title's months as keyed state, one state for each group
of titles, so a batch costs in proportion to the groups that it touches.  For each title with new
votes the stream writes its months, as partition ``batch=N`` of the table ``titles``.  What the
activity threshold and the genre nodes need is kept as a small table of ``levels``: for each tag and
number of rated months, how many titles there are and the sum of their mean ratings as whole numbers.
A batch moves these by the difference between the touched titles' old and new figures.  The threshold
is then read off the levels, and titles above it are the curated ones: whoever crosses it enters or
leaves without being computed again.

The partition of ``thresholds`` is written last, and readers take the latest one and nothing
newer, so all results belong to the same batch.  A batch that is repeated after a stop gives the
same rows again, and readers take each row once.  Rejected votes go to ``quarantine`` through
Spark's own file sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import epoch_to_month, epoch_to_timestamp, rating_halves
from reelstats.operators import curation as C
from reelstats.schemas import RATINGS, TITLES
from reelstats.session import ship_package, work_path
from reelstats.sources.tables import read_input, resumable_run, stream_input

SUMS = "imdbId bigint, month bigint, halves bigint, votes bigint, last bigint"
CHANGED = ("imdbId bigint, monthsBefore bigint, tenthsBefore bigint, monthsNow bigint, tenthsNow bigint, "
           "months array<bigint>, halves array<bigint>, votes array<bigint>, last bigint")
LEVELS = "tag string, months bigint, titles bigint, tenths bigint"
THRESHOLD = "threshold bigint, titles bigint"

# Rows that a task gathers before it adds them up.  If more than half of them remain, it passes them on.
HELD_ROWS = 1_000_000

# Titles are dealt into so many groups, each with one state.  A call to Python costs milliseconds, so a
# state for each title would cost more than its sums.  Stored progress depends on this number.
TITLE_GROUPS = 16_384


def vote_sums(votes: DataFrame) -> DataFrame:
    """Votes summed within each task, so that a title with very many costs few rows.

    Columns: movieId, month (days since 1970 of its first day), halves, last (vote time), votes.
    """
    names = ["movieId", "month", "halves", "last", "votes"]

    def total(held: list[pa.RecordBatch]) -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(names[:2], use_threads=False).aggregate(
            [("halves", "sum"), ("last", "max"), ("votes", "sum")])
        return sums.select(["movieId", "month", "halves_sum", "last_max", "votes_sum"]).rename_columns(names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch.append_column("votes", pa.repeat(1, batch.num_rows)))
            rows += batch.num_rows
            if rows > HELD_ROWS:
                held = total(held).to_batches()
                rows = sum(part.num_rows for part in held)
                if rows > HELD_ROWS // 2:
                    yield from held
                    held, rows = [], 0
        if held:
            yield from total(held).to_batches()

    plain = C.valid_votes(votes).select("movieId", F.unix_date(epoch_to_month("timestamp")).cast("long").alias("month"),
                                        rating_halves("rating").alias("halves"), F.col("timestamp").alias("last"))
    return plain.mapInArrow(add, "movieId bigint, month bigint, halves bigint, last bigint, votes bigint")


def add_to_titles(key: tuple[int], frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add new sums to the months of a group of titles; returns the changed titles' figures before and after.

    The state holds rows of title, month, halves and votes, in this order, and each title's last vote time.
    """
    sums, times = (np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"")))
    before = sums.reshape(-1, 4)
    new = np.concatenate([f[["imdbId", "month", "halves", "votes", "last"]].to_numpy(np.int64) for f in frames])

    rows = np.concatenate([before, new[:, :4]])
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    after = np.hstack([rows[starts, :2], np.add.reduceat(rows[:, 2:], starts)])
    titles, first = np.unique(after[:, 0], return_index=True)
    last = np.full(len(titles), np.iinfo(np.int64).min)
    last[np.searchsorted(titles, np.unique(before[:, 0]))] = times
    np.maximum.at(last, np.searchsorted(titles, new[:, 0]), new[:, 4])
    state.update((after.tobytes(), last.tobytes()))

    figures = {"imdbId": titles}
    for side, table in (("Before", before), ("Now", after)):
        place = np.searchsorted(titles, table[:, 0])
        figures[f"months{side}"] = np.bincount(place, minlength=len(titles))
        figures[f"tenths{side}"] = np.bincount(place, 5 * table[:, 2] // table[:, 3], len(titles)).astype(np.int64)
    for column, name in enumerate(("months", "halves", "votes"), 1):
        figures[name] = np.split(after[:, column], first[1:])
    yield pd.DataFrame(figures | {"last": last})[np.isin(titles, new[:, 0])]


def moved_levels(changed: DataFrame, clean: DataFrame) -> DataFrame:
    """What the changed titles take from some levels and add to others; tag null stands for all titles."""
    sides = F.array(*(F.struct(F.col(f"months{side}").alias("months"), F.lit(sign).cast("long").alias("titles"),
                               (sign * F.col(f"tenths{side}")).alias("tenths")) for side, sign in (("Before", -1), ("Now", 1))))
    tags = F.concat(F.array(F.lit(None).cast("string")), "genres")
    return (changed.join(clean.select(F.col("id").alias("imdbId"), "genres"), "imdbId")
            .select(tags.alias("tags"), sides.alias("sides")).select(F.explode("tags").alias("tag"), "sides")
            .select("tag", F.inline("sides")).filter("months > 0"))


def run_vote_stream(spark: SparkSession, votes: DataFrame, links: DataFrame, raw_titles: DataFrame, out_dir: str,
                    p: float = 0.75) -> None:
    """Take in everything that the stream ``votes`` has to offer and bring the tables in ``out_dir`` up to date.

    Progress lives beside them; a later call goes on where this one ended.
    """
    ship_package(spark)
    clean = C.clean_titles(raw_titles)

    def publish(changes: DataFrame, batch: int) -> None:
        def write(df: DataFrame, table: str) -> None:
            df.write.mode("append").option("compression", "zstd").parquet(f"{out_dir}/{table}/batch={batch}")

        write(changes, "titles")
        changed = spark.read.schema(CHANGED).parquet(f"{out_dir}/titles/batch={batch}").dropDuplicates(["imdbId"])
        levels = moved_levels(changed, clean)
        if batch:
            levels = levels.unionByName(levels_of(spark, out_dir, batch - 1))
        write(levels.groupBy("tag", "months").agg(F.sum("titles").alias("titles"), F.sum("tenths").alias("tenths"))
              .filter("titles > 0").coalesce(1), "levels")
        counts = levels_of(spark, out_dir, batch).filter("tag IS NULL").select("months", F.col("titles").alias("freq"))
        write(C.threshold_of_histogram(counts, p, "months").coalesce(1), "thresholds")

    sums = vote_sums(votes).join(links.select("movieId", "imdbId"), "movieId").drop("movieId")
    changes = sums.withColumn("part", F.pmod("imdbId", F.lit(TITLE_GROUPS))).groupBy("part").applyInPandasWithState(
        add_to_titles, CHANGED, "sums binary, times binary", "update", "NoTimeout")
    rejected = C.quarantined_votes(votes).writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
    queries = [writer.option("checkpointLocation", f"{out_dir}/progress/{name}").trigger(availableNow=True).start()
               for name, writer in (("quarantine", rejected), ("titles", changes.writeStream.outputMode("update").foreachBatch(publish)))]
    for query in queries:
        query.awaitTermination()


def levels_of(spark: SparkSession, out_dir: str, batch: int) -> DataFrame:
    return spark.read.schema(LEVELS).parquet(f"{out_dir}/levels/batch={batch}").dropDuplicates(["tag", "months"])


def published(spark: SparkSession, out_dir: str) -> tuple[int, int | None]:
    """The latest batch whose results are complete, -1 before the first, and its activity threshold."""
    try:
        rows = spark.read.schema(f"{THRESHOLD}, batch int").parquet(f"{out_dir}/thresholds")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, None
    last = rows.agg(F.max(F.struct("batch", "threshold")).alias("last")).first()["last"]
    return (last["batch"], last["threshold"]) if last else (-1, None)


def latest_titles(spark: SparkSession, out_dir: str, batch: int) -> DataFrame:
    """Every title's figures as of ``batch``: imdbId, monthsNow, months, halves, votes and last."""
    if batch < 0:
        return spark.createDataFrame([], CHANGED).select("imdbId", "monthsNow", "months", "halves", "votes", "last")
    rows = spark.read.schema(f"{CHANGED}, batch int").parquet(f"{out_dir}/titles").filter(F.col("batch") <= batch)
    return (rows.groupBy("imdbId").agg(F.max_by(F.struct("monthsNow", "months", "halves", "votes", "last"), "batch").alias("now"))
            .select("imdbId", "now.*"))


def monthly_sums(titles: DataFrame) -> DataFrame:
    """One row per title and month of ``latest_titles``: imdbId, date, halves, votes and rating."""
    rows = titles.select("imdbId", F.inline(F.arrays_zip("months", "halves", "votes")))
    return C.with_monthly_rating(rows.select("imdbId", F.date_from_unix_date(F.col("months").cast("int")).alias("date"), "halves", "votes"))


def curated_from_stream(spark: SparkSession, out_dir: str, raw_titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The curated (ratings, titles) tables, both as of the latest published batch."""
    batch, threshold = published(spark, out_dir)
    active = latest_titles(spark, out_dir, batch).filter(F.col("monthsNow") >= F.lit(threshold).cast("long"))
    ratings, titles = C.reconcile(monthly_sums(active).select(*RATINGS.fieldNames()), C.clean_titles(raw_titles))
    return ratings, titles.select(*TITLES.fieldNames())


def genre_nodes_from_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """Genre nodes of the curated titles as of the latest published batch, from the levels alone."""
    batch, threshold = published(spark, out_dir)
    levels = levels_of(spark, out_dir, batch) if batch >= 0 else spark.createDataFrame([], LEVELS)
    number = F.sum("titles")
    return (levels.filter(F.col("tag").isNotNull() & (F.col("months") >= F.lit(threshold).cast("long")))
            .groupBy(F.col("tag").alias("id"))
            .agg(number.alias("count"), (F.sum(F.col("tenths") / F.col("months")) / 10 / number).alias("avgRating")))


# Entry points taking (spark, tables_dir) -------------------------------------

def current_stream(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the stream over the votes of ``tables_dir``, after taking in what is new.

    If files that it has read were replaced or removed, or links or titles changed, a new stream starts.
    """
    run = resumable_run(spark, work_path(spark, "vote-stream", tables_dir), tables_dir, ["raw_ratings"], ["links", "raw_titles"])
    run_vote_stream(spark, stream_input(spark, tables_dir, "raw_ratings"), read_input(spark, tables_dir, "links"),
                    read_input(spark, tables_dir, "raw_titles"), run)
    return run


def stream_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratings kept current from the votes read as a stream."""
    run = current_stream(spark, tables_dir)
    return monthly_sums(latest_titles(spark, run, published(spark, run)[0])).select("imdbId", "date", "rating", "votes")


def stream_title_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated months, valid votes and last vote of every title, kept current from a stream."""
    run = current_stream(spark, tables_dir)
    total = F.aggregate("votes", F.lit(0).cast("long"), lambda a, b: a + b)
    return latest_titles(spark, run, published(spark, run)[0]).select(
        "imdbId", F.col("monthsNow").alias("months"), total.alias("votes"), epoch_to_timestamp("last").alias("lastVote"))


def stream_genre_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre nodes kept current while votes arrive as a stream."""
    return genre_nodes_from_stream(spark, current_stream(spark, tables_dir))


def stream_curated_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated monthly ratings with their titles, kept current while votes arrive as a stream."""
    run = current_stream(spark, tables_dir)
    ratings, titles = curated_from_stream(spark, run, read_input(spark, tables_dir, "raw_titles"))
    return ratings.join(titles.select(F.col("id").alias("imdbId"), "title"), "imdbId")
