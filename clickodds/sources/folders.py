"""Versioned output directories.

Jobs never overwrite or delete earlier output. Each run writes a new numbered version and commits
it with a marker file, and readers only see committed versions. A rerun therefore replaces the
output atomically, and a failed run leaves the previous version active.
"""

import logging
import re
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickodds.sources.parquet import read_stored, write_table
from clickodds.sources.paths import SharedPath
from clickodds.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED.json"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)")


@dataclass(frozen=True)
class Version:
    """One run's output directory. ``note`` holds metadata that is saved as JSON on commit."""

    path: str
    note: dict[str, Any]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def number(self) -> int:
        return int(VERSION_NAME_PATTERN.fullmatch(self.name)[1])

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"


class OutputFolder:
    """A directory of versions from ``v000001`` up. Only one application may write at a time."""

    _numbering = threading.Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: list[int] = []

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in reversed(self._numbers()):
            marker = SharedPath(self.spark, f"{self.path_of(number)}/{FINISHED_MARKER}")
            if marker.exists():
                yield Version(self.path_of(number), marker.read_json())

    def latest(self) -> Version:
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"no finished output in {self.root}")

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Open the next version for writing and commit it if the block exits without error."""
        with self._numbering:
            version = Version(
                self.path_of(max(self._numbers(), default=0) + 1), metadata
            )
            SharedPath(self.spark, version.path).create_folder()
        with scratch_scope():
            yield version
        SharedPath(self.spark, version / FINISHED_MARKER).write_json(version.note)
        logger.info("published %s", version.path)

    def resume(self, signature: str | None, build: Callable[[Version], Any]) -> Version:
        """Reuse the latest version if its signature matches, otherwise build a new one.

        The signature identifies a stage's inputs and config. Without one the stage is always built.
        """
        latest = next(self.newest_first(), None)
        if signature and latest and latest.note.get("signature") == signature:
            logger.info("keeping the finished %s", latest.path)
            return latest
        with self.publish(signature=signature) as version:
            build(version)
        return version

    def resume_table(
        self,
        signature: str,
        compute: Callable[[], DataFrame],
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Run ``resume`` for a single-table stage and return the table read from storage."""

        def build(version: Version) -> None:
            stored_df = write_table(compute(), version / "rows", partition_by)
            version.note["schema"] = stored_df.schema.toDDL()

        version = self.resume(signature, build)
        return read_stored(
            self.spark, version / "rows", version.note["schema"], partition_by
        )

    def _numbers(self) -> list[int]:
        """Return sorted version numbers. The listing is cached, as streams need it every batch."""
        numbers = list(self._seen)
        if not numbers:
            names = SharedPath(self.spark, self.root).child_names()
            numbers = sorted(
                int(match[1])
                for match in map(VERSION_NAME_PATTERN.fullmatch, names)
                if match
            )
        while (
            numbers and SharedPath(self.spark, self.path_of(numbers[-1] + 1)).exists()
        ):
            numbers.append(numbers[-1] + 1)
        self._seen = numbers
        return numbers

    def path_of(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"


def resolve_latest(spark: SparkSession, path: str) -> str:
    """Resolve a ``latest`` path segment to the newest committed version."""
    root, separator, subpath = f"{path}/".partition("/latest/")
    if not separator or SharedPath(spark, f"{root}/latest").exists():
        return path
    return (OutputFolder(spark, root).latest() / subpath).rstrip("/")


def publish_table(df: DataFrame, output: str) -> DataFrame:
    """Publish a DataFrame as ``rows`` in the next version of ``output`` and read it back."""
    with OutputFolder(df.sparkSession, output).publish() as version:
        return write_table(df, version / "rows")
