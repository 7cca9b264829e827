"""Spark-native analytics for catalogues of tagged titles and their timestamped votes.

The package turns raw vote drops and a catalogue dump into two compact curated
tables (monthly ratings per title, cleaned titles) and runs dashboard analyses
over them: a genre co-occurrence network, ratings by release year, rating drift
after release, runtime statistics, rankings, title search and trend fitting.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans partial aggregation before every shuffle.
"""

__all__ = ["schemas", "session"]
