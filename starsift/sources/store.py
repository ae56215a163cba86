"""A versioned result store with atomic commits, so readers never see a partial write.

Each write goes to a new folder ``<name>/v<number>-<attempt>`` and is committed by creating a marker
file. An interrupted job therefore leaves the previous version readable, a rerun supersedes it, and
nothing is ever deleted or overwritten.

Versions 10 and up are nested in range folders, e.g. ``from300/from340/v000345-<attempt>``. Finding
the latest lists about ten entries per digit, so a stream does not slow down as versions accumulate.
"""

import logging
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.errors import NotFittedError
from starsift.sources import filesystem
from starsift.sources.scratch import new_folder

log = logging.getLogger(__name__)

_MARKER = "_PUBLISHED"
_VERSION_FOLDER = re.compile(r"v(\d+)-\w+|from(\d+)")


@dataclass(frozen=True)
class Store:
    """Named, versioned results under a root folder. Assumes one writer per name at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, job_name: str) -> "Store":
        """Open the store at ``folder``, or a new one for ``job_name`` in the scratch space."""
        return cls(spark, str(folder) if folder else new_folder(spark, job_name))

    def path(self, name: str) -> str:
        """Return the folder path for ``name``."""
        return posixpath.join(self.root, name)

    def versions(self, name: str) -> dict[int, str]:
        """Map each committed version of ``name`` to its folder, oldest first."""
        return dict(reversed(list(self.newest_first(name))))

    def newest_first(self, name: str) -> Iterator[tuple[int, str]]:
        """Lazily yield ``(version, folder)`` for each committed version, newest first."""
        entries = filesystem.list_names(self.spark, self.path(name))
        parsed = [
            (int(m[1] or m[2]), m[0])
            for m in map(_VERSION_FOLDER.fullmatch, entries)
            if m
        ]
        for version, entry in sorted(parsed, reverse=True):
            folder = f"{self.path(name)}/{entry}"
            if entry.startswith("from"):
                yield from self.newest_first(f"{name}/{entry}")
            elif filesystem.exists(self.spark, f"{folder}/{_MARKER}"):
                yield version, folder

    def latest_version(self, name: str) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((version for version, _ in self.newest_first(name)), -1)

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self.latest_version(name) >= 0

    def current(self, name: str) -> str:
        """Return the folder of the latest committed version."""
        for _, folder in self.newest_first(name):
            return folder
        raise FileNotFoundError(f"nothing has been stored at {self.path(name)}")

    @contextmanager
    def publish(self, name: str, version: int | None = None) -> Iterator[str]:
        """Yield a new folder and commit it as the current version if the block succeeds."""
        if version is None:
            version = self.latest_version(name) + 1
        attempt = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        folder = posixpath.join(
            self.path(name), *_version_range_folders(version), attempt
        )
        yield folder
        filesystem.touch(self.spark, f"{folder}/{_MARKER}")
        log.info("Stored %s at %s", name, folder)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Write ``df`` as a Parquet table and return a DataFrame backed by the written files."""
        with self.publish(name, version) as folder:
            df.write.partitionBy(*partition_by).parquet(folder)
            if partition_by and not filesystem.list_names(self.spark, folder, "*=*"):
                # An empty partitioned write produces no data files, so add one to keep the schema.
                df.limit(0).write.mode("append").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def write_all(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, so small reports do not wait on each other."""
        writes = [
            partial(self.write, name, df, version=version)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.read.parquet(self.current(name))

    def append(self, tables: Mapping[str, DataFrame], batch_id: int) -> None:
        """Append a batch to each table, skipping tables that already committed ``batch_id``."""
        pending = {
            name: df
            for name, df in tables.items()
            if self.latest_version(name) < batch_id
        }
        self.write_all(pending, version=batch_id)

    def read_appended(self, name: str) -> DataFrame:
        """Read all batches of a table built with :meth:`append`."""
        folders = self.versions(name).values()
        if not folders:
            raise FileNotFoundError(f"nothing has been stored at {self.path(name)}")
        return self.spark.read.parquet(*folders)


def _version_range_folders(version: int) -> list[str]:
    exponents = reversed(range(1, len(str(version))))
    return [f"from{version - version % 10**exponent}" for exponent in exponents]


class Saveable(ABC):
    """Base class for fitted objects whose artifacts are saved together atomically."""

    @abstractmethod
    def write_to(self, folder: str) -> None:
        """Write this object's artifacts under ``folder``."""

    @classmethod
    @abstractmethod
    def read_from(cls, spark: SparkSession, folder: str) -> Self:
        """Load an instance from the artifacts written by :meth:`write_to`."""

    def save(self, store: Store, name: str) -> Self:
        """Publish this object as the current version of ``name``."""
        with store.publish(name) as folder:
            self.write_to(folder)
        return self

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the current version of ``name``, raising ``NotFittedError`` if there is none."""
        if not store.has(name):
            raise NotFittedError(
                f"no fitted {cls.__name__} has been saved at {store.path(name)}"
            )
        return cls.read_from(store.spark, store.current(name))
