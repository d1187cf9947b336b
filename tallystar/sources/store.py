"""Versioned output folders with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so a job that fails midway leaves nothing to
read. Here every write goes to a new folder, and a small manifest per release lists the active folders:

    <folder>/_releases/00000002.json
    <folder>/<table>/00000002-<random>/[part=<label>/]<data files>

Nothing is ever deleted. `Store.stale_paths` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.errors import ConcurrentWriteError
from tallystar.session import run_concurrently
from tallystar.sources import filesystem
from tallystar.sources.formats import FORMATS
from tallystar.sources.literals import create_lookup_table

# DataFrames with this column are partitioned by it on write, and each partition can be replaced independently.
PARTITION_COLUMN = "part"


def partition_by_label(df: DataFrame, label: Column) -> DataFrame:
    """Add `label` as the partition column and rebalance so that files are evenly sized despite skew."""
    return df.withColumn(PARTITION_COLUMN, label).hint("rebalance", PARTITION_COLUMN)


def label_of(part: str) -> str | None:
    """Return the partition value from a part's path, or None if it was written unpartitioned."""
    return part.partition("=")[2] or None


@dataclass
class TableMetadata:
    """A table's entry in a release manifest. `parts` lists its data folders, relative to the table folder."""

    file_format: str
    schema: dict
    parts: list[str]


class Store:
    """A snapshot of a folder's latest release, plus staged changes that other jobs see only after `publish`.

    Pass `release` to read an earlier snapshot, such as last month's reports as originally published.
    """

    def __init__(self, spark: SparkSession, folder: str, release: int | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        release_pattern = "*" if release is None else f"{release:08d}"
        filename = filesystem.get_last_name(
            spark, f"{self.folder}/_releases/{release_pattern}.json"
        )
        if release is not None and not filename:
            raise FileNotFoundError(f"{self.folder} has no release {release}")
        manifest = (
            json.loads(
                filesystem.read_text(spark, f"{self.folder}/_releases/{filename}")
            )
            if filename
            else {}
        )
        self.release: int = manifest.get("release", 0)
        self.notes: dict = manifest.get("notes", {})
        self.tables = {
            name: TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def parts(self, name: str, labels: Collection[str] | None = None) -> list[str]:
        """List a table's parts, oldest first, optionally pruned to `labels`. Unpartitioned parts are always kept."""
        parts = self.tables[name].parts if name in self else []
        if labels is None:
            return list(parts)
        return [
            part for part in parts if label_of(part) is None or label_of(part) in labels
        ]

    def paths(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return the paths of a table's data folders, e.g. for use by external tools."""
        return [
            f"{self.folder}/{name}/{part}"
            for part in (self.parts(name) if parts is None else parts)
        ]

    def schema(self, name: str) -> StructType:
        """Return the schema of a table's most recent write."""
        if name not in self:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.folder}"
            )
        return StructType.fromJson(self.tables[name].schema)

    def read(
        self,
        name: str,
        parts: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table or a subset of its parts. Columns in `schema` that older files lack are read as null."""
        schema = schema or self.schema(name)
        if paths := self.paths(name, parts):
            return FORMATS[self.tables[name].file_format].read(
                self.spark, paths, schema
            )
        return create_lookup_table(self.spark, [], schema)

    def read_all(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all tables by default."""
        return {
            name: self.read(name)
            for name in (sorted(self.tables) if names is None else names)
        }

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace a whole table."""
        self.tables[name] = self._write_files(name, df, file_format)

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.spark,
            *[
                partial(self.write, name, df, file_format)
                for name, df in tables.items()
            ],
        )

    def append(
        self, name: str, df: DataFrame, replacing: Collection[str] = ()
    ) -> list[str]:
        """Append rows to a Parquet table, superseding the parts in `replacing`, and return the new parts."""
        if name in self and self.tables[name].file_format != "parquet":
            raise ValueError(
                f"{name} in {self.folder} is an export, which can be replaced but not added to"
            )
        new_metadata = self._write_files(name, df, "parquet")
        retained_parts = [part for part in self.parts(name) if part not in replacing]
        self.tables[name] = TableMetadata(
            "parquet", new_metadata.schema, retained_parts + new_metadata.parts
        )
        return new_metadata.parts

    def publish(self) -> None:
        """Atomically commit all changes to tables and notes as a new release."""
        release = self.release + 1
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = json.dumps(
            {"release": release, "notes": self.notes, "tables": tables}
        )
        if not filesystem.create_if_absent(
            self.spark, f"{self.folder}/_releases/{release:08d}.json", manifest
        ):
            raise ConcurrentWriteError(
                f"another job has published release {release} of {self.folder}; run again"
            )
        self.release = release

    def stale_paths(self) -> list[str]:
        """List folders from earlier releases and failed runs unused by this release, excluding in-progress writes."""
        stale = []
        for name, table in sorted(self.tables.items()):
            active_write_ids = {part.partition("/")[0] for part in table.parts}
            for write_id in filesystem.list_names(
                self.spark, f"{self.folder}/{name}/{'[0-9]' * 8}-*"
            ):
                if write_id in active_write_ids:
                    stale += self.paths(
                        name,
                        [
                            p
                            for p in self._labelled_parts(name, write_id)
                            if p not in table.parts
                        ],
                    )
                elif int(write_id[:8]) <= self.release:
                    stale += self.paths(name, [write_id])
        return stale

    def _write_files(self, name: str, df: DataFrame, file_format: str) -> TableMetadata:
        write_id = f"{self.release + 1:08d}-{uuid.uuid4().hex[:12]}"
        [path] = self.paths(name, [write_id])
        schema = (
            StructType([field for field in df.schema if field.name != PARTITION_COLUMN])
            .toNullable()
            .jsonValue()
        )
        if file_format == "parquet" and PARTITION_COLUMN in df.columns:
            df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            return TableMetadata(
                file_format, schema, self._labelled_parts(name, write_id)
            )
        FORMATS[file_format].write(df.drop(PARTITION_COLUMN), path)
        return TableMetadata(file_format, schema, [write_id])

    def _labelled_parts(self, name: str, write_id: str) -> list[str]:
        partition_dirs = filesystem.list_names(
            self.spark, f"{self.folder}/{name}/{write_id}/{PARTITION_COLUMN}=*"
        )
        return [f"{write_id}/{partition_dir}" for partition_dir in partition_dirs]
