"""Transactional store that commits a job's Parquet tables and progress atomically.

Plain Parquet has no ``MERGE``, and overwriting a directory is not crash-safe. Each change is
therefore written to a new *part* directory, and a versioned JSON commit file then lists the parts
that make up each table::

    <store>/_commits/0000000007.json       schemas, parts and progress
    <store>/<table>/_part=<id>/*.parquet

Uncommitted writes from a failed run are invisible to readers and restarted jobs. A store supports
one writer at a time and never deletes files; see :meth:`Store.obsolete_parts`.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.filesystem import FileSystem
from millrace.operators.screening import REJECT_REASON, filter_valid_rows, rejected
from millrace.session import prunable_timestamps
from millrace.sinks.clustering import cluster_rows
from millrace.sinks.rules import MergeRule
from millrace.workspace import prepare_hash_join_keys, make_temp_path

logger = logging.getLogger(__name__)

REJECTS_TABLE = "rejects"

# Parts up to this size are compacted on every merge, and on append once enough have accumulated.
SMALL_PART_SETTING = "spark.millrace.smallPartBytes"
_DEFAULT_SMALL_PART_BYTES = 128 * 2**20
_MAX_SMALL_PARTS = 16

_PART = "_part"
_TOUCHED = "_touched"
_PARALLEL_WRITES = 8


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata in a commit. ``parts`` maps part IDs to sizes in bytes, oldest first."""

    schema: dict
    parts: dict[str, int]
    rule: dict | None = None
    split_by: str | None = None
    cluster_by: Sequence[str] = ()


class Store:
    """The tables under ``path`` as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, self.path)
        latest_commit_path = self.files.last_match(f"{self.path}/_commits/*.json")
        commit = (
            json.loads(self.files.read_text(latest_commit_path))
            if latest_commit_path
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.progress: dict = commit.get("progress", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in commit.get("tables", {}).items()
        }

    @classmethod
    def of_job(cls, spark: SparkSession, warehouse: str | None, job: str) -> Store:
        """Open the job's store in ``warehouse``, or a new one in the shared directory if unset."""
        return cls(
            spark, f"{warehouse}/{job}" if warehouse else make_temp_path(spark, job)
        )

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a table. Use ``<table>/<value>`` to read a single ``split_by`` partition."""
        name, _, partition_value = name.partition("/")
        if name not in self._tables:
            raise KeyError(f"{self.path} has no table {name}, only {self.tables}")
        table = self._tables[name]
        if table.rule:
            rule = MergeRule.from_dict(table.rule)
            df = rule.visible(self._combined(name, rule))
        else:
            df = self._scan(name, table.parts)
        return (
            df.filter(F.col(table.split_by) == partition_value)
            if partition_value
            else df
        )

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self._tables else None

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and progress atomically. Nothing is committed on failure."""
        with ExitStack() as cleanup, ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            transaction = Transaction(self, pool, cleanup)
            yield transaction
            updated_tables = transaction._finish()
        version = self.version + 1
        tables = {**self._tables, **updated_tables}
        table_dicts = {name: asdict(table) for name, table in tables.items()}
        commit = {
            "version": version,
            "progress": transaction.progress,
            "tables": table_dicts,
        }
        self.files.publish_text(
            f"{self.path}/_commits/{version:010d}.json", json.dumps(commit)
        )
        self.version, self.progress, self._tables = (
            version,
            transaction.progress,
            tables,
        )

    def record(self, **progress: object) -> None:
        """Commit a progress update without writing table data."""
        with self.transaction() as transaction:
            transaction.progress.update(progress)

    def compact(self, name: str) -> None:
        """Compact a table into a single part, which can be read without a shuffle."""
        table = self._tables[name]
        with self.transaction() as transaction:
            transaction._write(
                name, self._scan(name, table.parts), replace(table, parts={})
            )

    def parts(self, name: str) -> list[str]:
        """Return the paths of a table's active parts."""
        return [self._part_path(name, part_id) for part_id in self._tables[name].parts]

    def obsolete_parts(self) -> list[str]:
        """List superseded and orphaned part paths, safe to delete while no job uses the store."""
        active_part_ids = {
            part_id for table in self._tables.values() for part_id in table.parts
        }
        part_paths = self.files.glob(self._part_path("*", "*"))
        return [
            path
            for path in part_paths
            if path.rpartition("=")[2] not in active_part_ids
        ]

    def _combined(self, name: str, rule: MergeRule) -> DataFrame:
        """Merge on read: apply ``rule`` to keys in later parts and pass other base rows through.

        Keys are matched by hash. A collision only merges an extra key, which is harmless.
        """
        base_part_id, *delta_part_ids = self._tables[name].parts
        base_df = self._scan(name, [base_part_id])
        if not delta_part_ids:
            return base_df
        changes_df = self._scan(name, delta_part_ids)
        key_hash = F.xxhash64(*rule.keys)
        changed_keys_df = prepare_hash_join_keys(
            changes_df.select(key_hash.alias(_TOUCHED)).distinct()
        )
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, key_hash == F.col(_TOUCHED), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            rule.combine(matched_df.unionByName(changes_df))
        )

    def _part_path(self, name: str, part_id: str) -> str:
        return f"{self.path}/{name}/{_PART}={part_id}"

    def _scan(self, name: str, part_ids: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._tables[name].schema))
        paths = [self._part_path(name, part_id) for part_id in part_ids]
        return (
            reader.option("basePath", f"{self.path}/{name}").parquet(*paths).drop(_PART)
        )


class Transaction:
    """A set of writes that start immediately, run concurrently and commit atomically.

    ``split_by`` partitions a table by a column, with each partition readable as its own table.
    ``cluster_by`` clusters the files within each part.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor, cleanup: ExitStack):
        self.store = store
        self.progress = dict(store.progress)
        self._pool = pool
        self._cleanup = cleanup
        self._writes: dict[str, Future[_TableMetadata]] = {}
        self._rejects: Observation | None = None
        configured_bytes = store.spark.conf.get(SMALL_PART_SETTING, None)
        self._small_bytes = int(configured_bytes or _DEFAULT_SMALL_PART_BYTES)

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache parsed rows shared by multiple writes until the transaction ends.

        For shuffle output, materialize instead: Spark does not coalesce cached shuffle partitions,
        so each one would be written as a separate file.
        """
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def append(
        self,
        name: str,
        df: DataFrame,
        split_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Append rows, compacting small parts as they accumulate. Large parts are not rewritten."""
        table = self._continued(name, None, split_by, cluster_by)
        small_ids = [
            part_id
            for part_id, size in table.parts.items()
            if size <= self._small_bytes
        ]
        self._write_over(
            name, df, table, small_ids if len(small_ids) >= _MAX_SMALL_PARTS else []
        )

    def append_missing(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not already in the table, using null-safe comparison."""
        existing_df = self.store.read_if_present(name)
        if existing_df is not None:
            existing_keys_df = existing_df.select(F.struct(*keys).alias("_known"))
            df = df.join(
                existing_keys_df, F.struct(*keys) == F.col("_known"), "left_anti"
            )
        self.append(name, df)

    def replace(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._write(
            name,
            df,
            _TableMetadata(StructType().jsonValue(), {}, cluster_by=cluster_by),
        )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        rule: MergeRule,
        split_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Merge changes into the table. The cost scales with the size of the changes."""
        table = self._continued(name, rule.to_dict(), split_by, cluster_by)
        self._write_over(
            name,
            changes_df,
            table,
            _select_parts_to_compact(table.parts, self._small_bytes),
        )

    def set_aside(
        self, validated_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Quarantine rejected rows in the ``rejects`` table and return the valid rows.

        If ``columns`` is given, only those columns and the reject reason are stored. Rejected rows
        are counted in the ``rejected`` progress entry.
        """
        rejected_df = rejected(
            validated_df.select(REJECT_REASON, *columns) if columns else validated_df
        )
        self._rejects = Observation()
        self.append(
            REJECTS_TABLE,
            rejected_df.observe(self._rejects, F.count("*").alias("rows")),
        )
        return filter_valid_rows(validated_df)

    def _finish(self) -> dict[str, _TableMetadata]:
        updated_tables = {
            name: future.result() for name, future in self._writes.items()
        }
        if self._rejects and (count := self._rejects.get["rows"]):
            logger.info(
                "set %d rows aside in %s/%s", count, self.store.path, REJECTS_TABLE
            )
            self.progress["rejected"] = self.progress.get("rejected", 0) + count
        return updated_tables

    def _continued(
        self,
        name: str,
        rule: dict | None,
        split_by: str | None,
        cluster_by: Sequence[str],
    ) -> _TableMetadata:
        table = self.store._tables.get(
            name, _TableMetadata(StructType().jsonValue(), {}, rule, split_by)
        )
        if (table.rule, table.split_by) != (rule, split_by):
            raise ValueError(
                f"table {name} was written with other keys, rules or splits"
            )
        return replace(table, cluster_by=cluster_by)

    def _write_over(
        self, name: str, df: DataFrame, table: _TableMetadata, part_ids: Sequence[str]
    ) -> None:
        """Asynchronously compact ``df`` and the given parts into one part that replaces them."""
        if part_ids:
            df = self.store._scan(name, part_ids).unionByName(
                df, allowMissingColumns=True
            )
        retained_parts = {
            part_id: size
            for part_id, size in table.parts.items()
            if part_id not in part_ids
        }
        self._write(name, df, replace(table, parts=retained_parts))

    def _write(self, name: str, df: DataFrame, table: _TableMetadata) -> None:
        """Asynchronously write ``df`` as a new part of ``table``."""
        if name in self._writes:
            raise ValueError(f"table {name} is written twice in one transaction")
        part_id = f"v{self.store.version + 1}-{uuid.uuid4().hex}"
        path = self.store._part_path(name, part_id)

        def write_part() -> _TableMetadata:
            output_df = (
                MergeRule.from_dict(table.rule).combine(df) if table.rule else df
            )
            schema = _merge_schemas(StructType.fromJson(table.schema), output_df.schema)
            with prunable_timestamps(output_df.sparkSession):
                cluster_rows(output_df, table.cluster_by).write.parquet(
                    path, partitionBy=table.split_by
                )
            parts = {**table.parts, part_id: self.store.files.size(path)}
            return replace(table, schema=schema.jsonValue(), parts=parts)

        self._writes[name] = self._pool.submit(
            inheritable_thread_target(self.store.spark)(write_part)
        )


def _select_parts_to_compact(parts: dict[str, int], small_part_bytes: int) -> list[str]:
    """Select all parts starting at the first that is small or no larger than later parts combined.

    A large part triggers compaction only once as much newer data has been written. This leaves a
    logarithmic number of parts for :meth:`Store.read` to merge; a small table always has one part.
    """
    part_ids = list(parts)
    sizes = list(parts.values())
    for index, size in enumerate(sizes):
        if size <= max(small_part_bytes, sum(sizes[index + 1 :])):
            return part_ids[index:]
    return []


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing schema extended with any new columns. Type changes are rejected."""
    types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if types.get(field.name) not in (None, field.dataType.simpleString()):
            raise ValueError(f"column {field.name} is stored as {types[field.name]}")
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )
