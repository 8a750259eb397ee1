"""Reading the bank feeds delivered as Parquet tables.

A feed folder holds one ``<feed>.parquet`` per feed.  Columns are selected by
name and cast to the staging type, so a file with extra or reordered columns
still loads, and a scan only reads the columns a plan needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.schemas import ALL_FEEDS, FEEDS_BY_NAME, FeedSpec


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str | FeedSpec) -> DataFrame:
    """One feed with its staging column names and types."""
    spec = FEEDS_BY_NAME[feed] if isinstance(feed, str) else feed
    raw = spark.read.parquet(feed_path(folder, spec.feed))
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in spec.columns])


class LazyTables(Mapping):
    """A read-only mapping whose tables are built on first access, then kept.

    Plans touch only the tables they use, so a report over two tables does
    not list files or analyse expressions for the other six.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def read_feeds(spark: SparkSession, folder: str,
               specs: tuple[FeedSpec, ...] = ALL_FEEDS) -> Mapping[str, DataFrame]:
    """The feeds of ``specs`` by name, each read when first used."""
    return LazyTables({s.feed: (lambda s=s: read_feed(spark, folder, s)) for s in specs})
