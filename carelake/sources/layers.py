"""Versioned output folders whose tables are replaced together in one atomic commit.

A job writes its tables to a new subfolder and then publishes a small manifest that lists them.
Readers use the latest manifest, so they never see a partially written layer, and a failed job
leaves the previous release intact. Nothing is overwritten or deleted::

    <layer>/_releases/0000000002.json
    <layer>/release-2-5f0c9e1a/<table>/part-*.parquet
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.session import (
    PARQUET_OPTIONS,
    apply_defaults,
    run_concurrently,
    new_scratch_path,
)
from carelake.sources.csv_files import CSV_DIALECT
from carelake.sources.files import AtomicFileStore

MANIFEST_FOLDER = "_releases"

FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    },
    "csv": CSV_DIALECT | {"header": "true", "multiLine": "true", "lineSep": "\n"},
}

# A DataFrame, or a callable that builds one. Callables run concurrently, like the writes.
Output = DataFrame | Callable[[], DataFrame]


class Release(Mapping[str, DataFrame]):
    """One version of a layer: its tables by name, and the ``properties`` its job recorded."""

    def __init__(
        self,
        layer: "Layer",
        number: int,
        tables: dict[str, dict],
        properties: dict[str, Any],
    ) -> None:
        self.layer = layer
        self.number = number
        self.properties = properties
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # Written files are immutable, so reuse the DataFrame to list each folder only once.
        path = self.path(name)
        if path not in self._opened:
            self._opened[path] = self.read(
                name, StructType.fromJson(self._tables[name]["schema"])
            )
        return self._opened[path]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def path(self, name: str) -> str:
        """Return the folder containing a table's data files."""
        return f"{self.layer.folder}/{self._tables[name]['path']}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with the given schema."""
        file_format = self._tables[name]["format"]
        options = FORMAT_OPTIONS[file_format]
        return self.layer.spark.read.load(
            self.path(name), file_format, schema, **options
        )


class DraftRelease(Release):
    """An unpublished release, whose tables are visible only to the job writing them."""

    def __init__(self, layer: "Layer", base: Release | None) -> None:
        super().__init__(layer, 1 if base is None else base.number + 1, {}, {})
        self.base = base
        self._subfolder = f"release-{self.number}-{uuid.uuid4().hex[:8]}"

    def write(
        self, name: str, table: Output, file_format: str = "parquet", **options: str
    ) -> None:
        """Write one table, passing ``options`` such as ``partitionBy`` to Spark's writer."""
        df = table if isinstance(table, DataFrame) else table()
        path = f"{self._subfolder}/{name}"
        options = FORMAT_OPTIONS[file_format] | options
        df.write.save(f"{self.layer.folder}/{path}", file_format, **options)
        self._tables[name] = {
            "path": path,
            "format": file_format,
            "schema": df.schema.jsonValue(),
        }

    def write_all(
        self, tables: Mapping[str, Output], file_format: str = "parquet"
    ) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.layer.spark,
            {
                name: partial(self.write, name, table, file_format)
                for name, table in tables.items()
            },
        )

    def carry_over(self, table_names: Iterable[str]) -> None:
        """Reuse tables from the base release without copying their files."""
        self._tables.update({name: self.base._tables[name] for name in table_names})

    def publish(self, **properties: Any) -> Release:
        """Commit this draft as the current release; fails if another was published meanwhile."""
        manifest = {
            "number": self.number,
            "tables": self._tables,
            "properties": properties,
        }
        self.layer.manifests.create(
            _format_manifest_name(self.number), json.dumps(manifest)
        )
        return Release(self.layer, **manifest)


class Layer:
    """A folder of versioned releases, of which the latest is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder
        self.manifests = AtomicFileStore(spark, f"{folder}/{MANIFEST_FOLDER}")
        self._last_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty layer in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, label))

    def latest(self) -> Release | None:
        """Return the current release, or ``None`` if nothing has been published.

        Only the first call lists the manifests. Later calls probe forward from the last seen
        release, so micro-batches do not slow down as releases accumulate.
        """
        if self._last_seen and self.manifests.exists(
            _format_manifest_name(self._last_seen)
        ):
            while self.manifests.exists(_format_manifest_name(self._last_seen + 1)):
                self._last_seen += 1
        elif name := self.manifests.last_name("*.json"):
            self._last_seen = int(name.removesuffix(".json"))
        else:
            return None
        return Release(
            self,
            **json.loads(self.manifests.read(_format_manifest_name(self._last_seen))),
        )

    def current(self) -> Release:
        """Return the current release, raising ``FileNotFoundError`` if there is none."""
        release = self.latest()
        if release is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return release

    def superseded(self) -> list[str]:
        """List the old manifests and table folders that the current release does not reference.

        This includes output from failed jobs. The paths are safe to delete once no reader is
        using an earlier release.
        """
        current = self.current()
        root = AtomicFileStore(self.spark, self.folder)
        all_paths = (*root.find("release-*/*"), *root.find(f"{MANIFEST_FOLDER}/*.json"))
        candidates = {
            path
            for path in all_paths
            if int(re.search(r"\d+", path)[0]) <= current.number
        }
        candidates.remove(f"{MANIFEST_FOLDER}/{_format_manifest_name(current.number)}")
        referenced_paths = set(map(current.path, current))
        return sorted(
            {f"{self.folder}/{path}" for path in candidates} - referenced_paths
        )

    def draft(self) -> DraftRelease:
        """Start a draft of the next release."""
        return DraftRelease(self, self.latest())

    def revise(self) -> DraftRelease:
        """Start a draft based on the current release, which must exist."""
        return DraftRelease(self, self.current())

    def publish(
        self,
        tables: Mapping[str, Output],
        file_format: str = "parquet",
        **properties: Any,
    ) -> Release:
        """Atomically replace the layer's contents with ``tables``."""
        draft = self.draft()
        draft.write_all(tables, file_format)
        return draft.publish(**properties)


def _format_manifest_name(number: int) -> str:
    return f"{number:010d}.json"
