"""Tables with atomic commits, used to store job state.

Each write goes to a new numbered subdirectory and is committed by creating an empty marker file of the same
name in ``_commits``. An interrupted write therefore leaves the table unchanged, even on object stores, and
nothing is ever renamed or deleted. A commit can have a tag, which lets a restarted job detect work it has
already completed. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, StructType

from tallybook.functions.columns import quote_identifier
from tallybook.scale.joins import lookup
from tallybook.scale.sizing import get_shuffle_partitions
from tallybook.schemas import NUMBER, build_schema
from tallybook.session import materialized
from tallybook.sources.folders import Folder

COMMITS_DIR = "_commits"
BUCKETS_MARKER = "_buckets"
# Commit kinds. MERGED (a compaction) is suffixed with the number of the first commit it replaces.
FULL = "full"
ADDED = "added"
CHANGED = "changed"
MERGED = "merged"
DEFAULT_COMMIT_TAG = "write"


class MissingTableError(FileNotFoundError):
    """A required table has not been written."""


class Commit(NamedTuple):
    """A completed write. ``attempt`` keeps its directory from colliding with output left by a failed attempt."""

    number: int
    kind: str
    tag: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.tag}.{self.attempt}"

    @property
    def covers_from(self) -> int:
        """The number of the earliest commit whose rows this one contains or supersedes."""
        if self.kind.startswith(MERGED):
            return int(self.kind.removeprefix(MERGED))
        return 0 if self.kind == FULL else self.number


class StoredTable:
    """A table at ``path`` that supports overwrite and append. Rows are cast to ``schema``, if given.

    Live data spans at most ``MAX_FOLDERS`` directories. Compaction merges small recent commits, and includes an
    older one only once their combined size reaches its own, so even long-lived rows are rewritten only a few times.
    """

    MAX_FOLDERS = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._log = Folder(spark, f"{self.path}/{COMMITS_DIR}")
        self._markers: list[str] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        # The commit log is append-only, so the cached markers are valid as long as the count is unchanged.
        if self._log.size() != len(self._markers):
            self._markers = self._log.names()
        marker_parts = (name.split(".") for name in self._markers if name[0].isdigit())
        return [Commit(int(number), *rest) for number, *rest in marker_parts]

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        live: list[Commit] = []
        for commit in self.commits():
            live = [
                *(
                    previous
                    for previous in live
                    if previous.number < commit.covers_from
                ),
                commit,
            ]
        return live

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit, if any."""
        commits = self.commits()
        return commits[-1].tag if commits else None

    def folders(self, commits: Sequence[Commit] | None = None) -> list[str]:
        """Return the data directories of ``commits``, defaulting to the current snapshot."""
        return [
            f"{self.path}/{commit.name}" for commit in commits or self.live_commits()
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_commits(self._require_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        commit_dirs = self.folders(commits)
        # Spark's partition discovery handles one root directory at a time.
        roots = commit_dirs if self.partition_by else [commit_dirs]
        return reduce(
            DataFrame.unionByName,
            [self.spark.read.load(root, "parquet", self.schema) for root in roots],
        )

    def replace(self, rows: DataFrame, tag: str = DEFAULT_COMMIT_TAG) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, FULL, tag)

    def append(self, rows: DataFrame, tag: str = DEFAULT_COMMIT_TAG) -> None:
        """Append ``rows`` to the table."""
        self._make_room()
        self._write(rows, ADDED, tag)

    def _make_room(self) -> None:
        live = self.live_commits()
        if len(live) < self.MAX_FOLDERS:
            return
        sizes = [
            Folder(self.spark, commit_dir).total_bytes()
            for commit_dir in self.folders(live)
        ]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(live) - 2,
        )
        kind = f"{MERGED}{live[start].number}" if start else FULL
        self._write(
            self._merged(live[start:], is_whole=not start), kind, self.last_tag()
        )

    def _merged(self, commits: Sequence[Commit], is_whole: bool) -> DataFrame:
        return self.read_commits(commits)

    def _require_commits(self) -> list[Commit]:
        commits = self.live_commits()
        if not commits:
            raise MissingTableError(f"no table has been published at {self.path}")
        return commits

    def _write(self, rows: DataFrame, kind: str, tag: str) -> None:
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"a tag may hold only letters, digits, hyphens and underscores, not {tag!r}"
            )
        next_number = max((commit.number for commit in self.commits()), default=0) + 1
        commit = Commit(next_number, kind, tag, uuid.uuid4().hex[:8])
        self._save(rows, commit)
        self._log.mark(commit.name)
        self._markers.append(commit.name)

    def _save(self, rows: DataFrame, commit: Commit) -> None:
        output_df = (
            rows if self.schema is None else conform_to_schema(rows, self.schema)
        )
        output_df.write.parquet(
            f"{self.path}/{commit.name}", partitionBy=self.partition_by or None
        )


class KeyedTable(StoredTable):
    """A merge-on-read stored table that supports lookups, upserts and deletes by key.

    An upsert writes only the affected keys, and reads return each key's latest rows. Every commit is bucketed by
    a hash of the key, so a lookup scans only the matching buckets. The bucket count is the shuffle partition count
    of the session that created the table, capped at ``MAX_BUCKETS``. Null is a valid key, and a table with no
    commits reads as empty.
    """

    MAX_BUCKETS = 4096

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        storage_schema = build_schema(
            schema, _removed=BooleanType(), _commit=NUMBER, _bucket=NUMBER
        )
        super().__init__(spark, path, storage_schema, partition_by=["_bucket"])
        self.keys = list(keys)

    @cached_property
    def _bucket(self) -> Column:
        marker_dir = Folder(self.spark, f"{self.path}/{BUCKETS_MARKER}")
        if not marker_dir.size():
            marker_dir.mark(
                str(min(self.MAX_BUCKETS, get_shuffle_partitions(self.spark)))
            )
        key_cols = [col(key).cast(self.schema[key].dataType) for key in self.keys]
        return pmod(xxhash64(*key_cols), lit(int(marker_dir.names()[0])))

    def _latest(self, commits: Sequence[Commit], predicate: Column) -> DataFrame:
        """Filter the rows of ``commits`` by ``predicate`` and keep each key's latest version, including tombstones."""
        df = (
            self.read_commits(commits)
            if commits
            else create_empty_df(self.spark, self.schema)
        ).filter(predicate)
        if len(commits) < 2:
            return df
        changes_df = self.read_commits(commits[1:]).filter(predicate)
        latest_commits_df = changes_df.groupBy(*self.keys).agg(
            F.max("_commit").alias("_latest")
        )
        df = lookup(df, latest_commits_df, *self.keys, nulls_match=True)
        return df.filter(isnull("_latest") | (col("_commit") == col("_latest"))).drop(
            "_latest"
        )

    def _rows(self, commits: Sequence[Commit], predicate: Column) -> DataFrame:
        return (
            self._latest(commits, predicate)
            .filter(isnull("_removed"))
            .drop("_removed", "_commit", "_bucket")
        )

    def _merged(self, commits: Sequence[Commit], is_whole: bool) -> DataFrame:
        return (
            self._rows(commits, lit(True))
            if is_whole
            else self._latest(commits, lit(True))
        )

    def read(self) -> DataFrame:
        return self._rows(self.live_commits(), lit(True))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the distinct keys in ``keys_df``, which should be cheap to evaluate twice."""
        (buckets,) = keys_df.agg(collect_set(self._bucket)).first()
        df = self._rows(
            self.live_commits(),
            expr(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"),
        )
        return lookup(
            df, keys_df.select(*self.keys), *self.keys, how="semi", nulls_match=True
        )

    def read_last_change(self) -> DataFrame:
        """Read the rows written by the latest commit, excluding tombstones."""
        return self._rows(self._require_commits()[-1:], lit(True))

    def upsert(
        self,
        rows: DataFrame,
        tag: str = DEFAULT_COMMIT_TAG,
        touched: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key, and delete any ``touched`` keys that are not in ``rows``."""
        self._make_room()
        if touched is not None:
            tombstones_df = touched.select(*self.keys, lit(True).alias("_removed"))
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(rows, CHANGED, tag)

    def accumulate(
        self, updates_df: DataFrame, combine: Callable[[DataFrame], DataFrame], tag: str
    ) -> None:
        """Merge ``updates_df`` (one row per key) into the table, unless the latest commit already has ``tag``.

        ``combine`` receives the existing and incoming rows for these keys and aggregates them to one row per key.
        """
        if not self.exists():
            self.replace(updates_df, tag)
        elif self.last_tag() != tag:
            with materialized(updates_df) as updates_df:
                self.upsert(
                    combine(self.read_keys(updates_df).unionByName(updates_df)), tag
                )

    def _save(self, rows: DataFrame, commit: Commit) -> None:
        bucketed_df = rows.withColumns(
            {"_commit": lit(commit.number), "_bucket": self._bucket}
        )
        super()._save(bucketed_df.hint("rebalance", "_bucket"), commit)


class BucketedLookupTable:
    """A static input that supports lookups by ``key`` without a full scan.

    The first lookup writes a bucketed copy to ``path``.
    """

    def __init__(self, rows: DataFrame, key: str, path: str):
        self.rows = rows
        self._table = KeyedTable(rows.sparkSession, path, rows.schema, [key])

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows for the distinct keys in ``keys_df``."""
        if not self._table.exists():
            self._table.replace(self.rows)
        return self._table.read_keys(keys_df)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    source_dtypes = dict(rows.dtypes)
    target_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if target_dtypes == list(source_dtypes.items()):
        return rows

    def build_cast_expr(name: str, dtype: str) -> str:
        if source_dtypes.get(name) == dtype:
            return quote_identifier(name)
        return f"CAST({quote_identifier(name) if name in source_dtypes else 'NULL'} AS {dtype}) AS {quote_identifier(name)}"

    return rows.selectExpr(
        *[build_cast_expr(name, dtype) for name, dtype in target_dtypes]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).limit(0), schema)
