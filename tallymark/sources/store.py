"""A Parquet store with atomic multi-table commits that applies each input exactly once.

Load, merge and streaming jobs keep their tables in a store directory::

    <store>/<table>/commit=<n>/   the rows inserted, updated or deleted by commit n
    <store>/_log/<n>/commit.json  the inputs processed and tables written by commit n

Changes are staged in a hidden directory and committed by a single rename, so a job can be
interrupted at any point and rerun. Files are immutable. A store supports one writer at a time and
requires a file system with atomic directory renames.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallymark.operators.grouped import latest_per_key
from tallymark.operators.joins import join_lookup, apply_bloom_filter
from tallymark.runtime import files
from tallymark.runtime.scratch import scratch_scope

# A keyed table is compacted once a read has to merge this many commits.
COMPACT_AFTER = 16
# Number of buckets per table in a new store. Aim for about 1 GB per bucket.
BUCKETS_SETTING = "spark.tallymark.store.buckets"
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Table:
    """A table definition. Tables with a ``key`` keep the latest row per key; others only append.

    Files are partitioned by a hash of ``bucket_by``, so lookups on that column can prune buckets.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names in ``schema``."""
        return StructType.fromDDL(self.schema).names


class Store:
    """A set of versioned tables sharing one directory and commit log.

    ``settings`` are parameters that the stored rows depend on, such as a threshold. Writes are
    rejected if their settings differ from those of earlier commits.
    """

    def __init__(self, spark: SparkSession, path: str, **settings: float):
        self.spark = spark
        self.path = path.rstrip("/")
        self._settings = settings
        self._log: list[dict] = []
        self._applied: dict[str, int] = {}

    @classmethod
    def as_built(cls, spark: SparkSession, path: str) -> "Store":
        """Open an existing store with the settings recorded in its first commit."""
        first_entry = json.loads(
            files.read_text_file(spark, f"{path.rstrip('/')}/_log/1/commit.json")
        )
        return cls(spark, path, **first_entry["settings"])

    def read(
        self,
        table: Table,
        *,
        among: DataFrame | None = None,
        where: Column | None = None,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the table's latest snapshot, or its snapshot after commit number ``as_of``.

        ``among`` (values of some key columns) and ``where`` filter rows before their versions are
        merged, so a lookup does not aggregate the whole table. If a row satisfies ``where``, all
        its later versions must satisfy it too.
        """
        commits = self.commits_of(table, as_of)
        return self._current_rows(
            table, self._versions(table, commits), len(commits), among, where
        )

    def read_sieved(
        self, table: Table, keys: DataFrame, **derived_columns: Column
    ) -> DataFrame:
        """Read the rows matching ``keys``, applying a Bloom filter before any shuffle.

        The result may include false positives. ``keys`` may also contain ``derived_columns``,
        which are computed from the table's key.
        """
        commits = self.commits_of(table)
        versions = apply_bloom_filter(
            self._versions(table, commits).withColumns(derived_columns), keys
        )
        return self._current_rows(table, versions, len(commits))

    def tables(self) -> dict[str, Table]:
        """Return the store's table definitions, keyed by name."""
        self._read_log()
        table_specs = (spec for entry in self._log for spec in entry["tables"].values())
        return {
            name: Table(name, schema, tuple(key), tuple(partition_by), *bucket_by)
            for name, schema, key, partition_by, *bucket_by in table_specs
        }

    def commits_of(self, table: Table, as_of: int | None = None) -> list[int]:
        """List the commits in the table's snapshot. Earlier ones only serve ``as_of`` reads."""
        self._read_log()
        commits = []
        for commit_number, entry in enumerate(self._log[:as_of], start=1):
            if table.name in entry["replaced"]:
                commits.clear()
            if table.name in entry["tables"]:
                commits.append(commit_number)
        return commits

    def n_buckets(self) -> int:
        """Return the bucket count from the commit log, or the configured count for a new store."""
        configured = self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        return self._latest("buckets") or int(configured)

    def apply_once(
        self,
        inputs: Mapping[str, int],
        update_fn: Callable[["Commit", list[str]], object],
    ) -> None:
        """Run ``update_fn`` on the inputs that have not been applied yet and commit its writes.

        ``inputs`` maps names, such as file paths, to sizes. An applied input whose size has changed
        raises ``ValueError``, since part of it is already in the tables.
        """
        self._finish_pending()
        if self._log and self._log[0]["settings"] != self._settings:
            raise ValueError(
                f"{self.path} was built with settings {self._log[0]['settings']}"
            )
        if self._log and not self._latest("buckets"):
            raise ValueError(
                f"{self.path} has no buckets; it can still be read but not extended"
            )
        for name, size in inputs.items():
            if self._applied.get(name, size) != size:
                raise ValueError(
                    f"{name} has changed since it was applied to {self.path}"
                )
        new_inputs = {
            name: size for name, size in inputs.items() if name not in self._applied
        }
        if not new_inputs:
            return
        for table in self._commit(
            new_inputs, lambda commit: update_fn(commit, sorted(new_inputs))
        ):
            if table.key and len(self.commits_of(table)) >= COMPACT_AFTER:
                self._compact(table)

    def _compact(self, table: Table) -> None:
        self._commit({}, lambda commit: commit.replace(table, self.read(table)))

    def _commit(
        self, inputs: dict[str, int], write_fn: Callable[["Commit"], object]
    ) -> list[Table]:
        commit_number = len(self._log) + 1
        pending_dir = f"{self.path}/_pending-{commit_number}"
        with scratch_scope(), files.publishing(self.spark, pending_dir) as staging_dir:
            commit = Commit(self, commit_number, staging_dir, self._latest("last_line"))
            write_fn(commit)
            entry = {
                "inputs": inputs,
                "settings": self._settings,
                "buckets": self.n_buckets(),
                "last_line": commit.last_line,
                "tables": {table.name: astuple(table) for table in commit.written},
                "replaced": [table.name for table in commit.replaced],
            }
            files.write_text_file(
                self.spark, f"{staging_dir}/commit.json", json.dumps(entry)
            )
            files.require_absent(self.spark, f"{self.path}/_log/{commit_number}")
        self._finish_pending()
        return commit.written

    def _finish_pending(self) -> None:
        """Finalize any pending commit: move its tables into place, then publish its log entry."""
        self._read_log()
        commit_number = len(self._log) + 1
        pending_dir = f"{self.path}/_pending-{commit_number}"
        if not files.exists(self.spark, pending_dir):
            return
        for name in json.loads(
            files.read_text_file(self.spark, f"{pending_dir}/commit.json")
        )["tables"]:
            if files.exists(self.spark, f"{pending_dir}/{name}"):
                files.move(
                    self.spark,
                    f"{pending_dir}/{name}",
                    f"{self.path}/{name}/commit={commit_number}",
                )
        files.move(self.spark, pending_dir, f"{self.path}/_log/{commit_number}")
        self._read_log()

    def _read_log(self) -> None:
        while files.exists(
            self.spark, entry_dir := f"{self.path}/_log/{len(self._log) + 1}"
        ):
            entry = json.loads(
                files.read_text_file(self.spark, f"{entry_dir}/commit.json")
            )
            self._log.append(entry)
            self._applied.update(entry["inputs"])

    def _versions(self, table: Table, commits: list[int]) -> DataFrame:
        table_dir = f"{self.path}/{table.name}"
        schema = f"{table.schema}, deleted boolean, commit int, bucket int"
        if not commits:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", table_dir)
        return reader.parquet(
            *[f"{table_dir}/commit={commit_number}" for commit_number in commits]
        )

    def _latest(self, field: str) -> int | None:
        return self._log[-1].get(field) if self._log else None

    def _bucket(self, table: Table) -> Column:
        return pmod(xxhash64(table.bucket_by), lit(self.n_buckets())).cast("int")

    def _current_rows(
        self,
        table: Table,
        versions: DataFrame,
        n_commits: int,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        not_deleted = col("deleted").isNull()
        if where is not None:
            versions = versions.filter(where)
        if among is not None and n_commits:
            if table.bucket_by in among.columns:
                bucket_ids = among.agg(collect_set(self._bucket(table))).first()[0]
                versions = versions.filter(col("bucket").isin(bucket_ids))
            versions = join_lookup(
                versions, among.distinct(), among.columns, "left_semi"
            )
        if table.key and n_commits > 1:
            # Within a commit, an upsert takes precedence over a tombstone for the same key.
            versions = latest_per_key(
                versions, table.key, col("commit") * 2 + not_deleted.cast("int")
            )
        return versions.filter(not_deleted).select(table.columns)


class Commit:
    """Staged changes to a store, with at most one write per table.

    ``last_line`` is the highest line number assigned so far and carries over to the next commit.
    Reads through ``store`` do not see the staged changes.
    """

    def __init__(
        self, store: Store, number: int, staging_dir: str, last_line: int | None
    ):
        self.number = number
        self.last_line = last_line
        self.written: list[Table] = []
        self.replaced: list[Table] = []
        self.store = store
        self._draft = staging_dir

    def read(
        self,
        table: Table,
        *,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`Store.read`, but include this commit's staged writes."""
        if table not in self.written:
            return self.store.read(table, among=among, where=where)
        versions = self._drafted(table).withColumn("commit", lit(self.number))
        prior_commits = [] if table in self.replaced else self.store.commits_of(table)
        if prior_commits:
            versions = versions.unionByName(self.store._versions(table, prior_commits))
        return self.store._current_rows(
            table, versions, len(prior_commits) + 1, among, where
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        *,
        delete: DataFrame | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Append ``rows``, or upsert them if the table has a key, and return a scan of them.

        ``delete`` identifies rows to remove and must include their keys and any column a reader's
        ``where`` may filter on. A key that is also in ``rows`` is upserted instead.
        ``gather=False`` skips the shuffle by bucket; use it when each task has enough rows to
        write a reasonably sized file to every bucket.
        """
        changes = rows.select(table.columns)
        if delete is not None:
            delete_columns = [name for name in table.columns if name in delete.columns]
            tombstones = delete.select(*delete_columns, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._save(table, changes, gather)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of them."""
        self.replaced.append(table)
        return self._save(table, rows.select(table.columns))

    def _save(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        partition_columns = table.partition_by
        if table.bucket_by:
            rows = rows.withColumn("bucket", self.store._bucket(table))
            # Rebalancing avoids a small file per task per bucket, and splits skewed buckets.
            rows = rows.hint("rebalance", "bucket") if gather else rows
            partition_columns = (*partition_columns, "bucket")
        rows.write.parquet(f"{self._draft}/{table.name}", partitionBy=partition_columns)
        self.written.append(table)
        return self.store._current_rows(table, self._drafted(table), n_commits=1)

    def _drafted(self, table: Table) -> DataFrame:
        reader = self.store.spark.read.schema(
            f"{table.schema}, deleted boolean, bucket int"
        )
        return reader.parquet(f"{self._draft}/{table.name}")
