"""Versioned job outputs with all-or-nothing publishing to the ``current`` subfolder.

Spark's overwrite mode deletes the old data before writing the new data, so a concurrent read or a
failed run can expose partial output. Instead, each version is written to a new folder under
``_data`` and committed with a small manifest in ``_versions``. Only then is it swapped with
``current``, using two renames. An interrupted run leaves the old data intact, and versions are
never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kindred.session import run_concurrently
from kindred.storage.files import Folder
from kindred.storage.scratch import mark_staged, write_parquet

DELIMITER = "|"
CURRENT = "current"


class Part(NamedTuple):
    """A data subfolder of an output. The row count is only recorded for Parquet parts."""

    name: str
    n_rows: int | None


class Output:
    """A versioned output folder. Only one writer at a time is supported.

    An instance sees the versions that existed when it was created and those it publishes itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        """If ``schema`` is given, an output with no versions is read as an empty DataFrame."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._folder = Folder(spark, self.path)
        self._log = Folder(spark, f"{self.path}/_versions")
        manifests = [name for name in self._log.names() if name.endswith(".json")]
        self.versions = [int(name.removesuffix(".json")) for name in manifests]

    def publish(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Publish ``rows`` as a new Parquet version and return the stored data."""
        self._publish(self._write(rows), rows.schema, notes)
        return self.read()

    def publish_once(self, build: Callable[[], DataFrame], **notes: Any) -> DataFrame:
        """Read the current version if its metadata matches ``notes``, or build and publish one."""
        if self.versions and self.notes() == notes:
            return self.read()
        return self.publish(build(), **notes)

    def publish_text(self, rows: DataFrame) -> None:
        """Publish a new version as pipe-delimited text. Arrays expand to one field per element."""
        fields = [
            F.col(name).cast("array<string>" if dtype.startswith("array") else "string")
            for name, dtype in rows.dtypes
        ]
        self.publish_files(rows.select(F.concat_ws(DELIMITER, *fields)).write.text)

    def publish_tables(self, tables: Mapping[str, DataFrame], **notes: Any) -> None:
        """Publish named Parquet tables as a single version so that they stay consistent."""

        def write_tables(path: str) -> None:
            writers = [
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, *writers)

        self.publish_files(write_tables, **notes)

    def publish_files(self, write: Callable[[str], None], **notes: Any) -> None:
        """Call ``write`` with a new path and publish its output as a new version."""
        part = Part(_new_part_name(), None)
        write(f"{self.path}/{part.name}")
        self._publish(part, None, notes)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current Parquet version, or the latest version earlier than ``before``."""
        return self._scan(self._parts(before))

    def read_tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables from the current version, as written by ``publish_tables``."""
        return [
            self.spark.read.parquet(f"{self.current_folder()}/{name}") for name in names
        ]

    def notes(self) -> dict[str, Any]:
        """Return the metadata that the writer recorded with the current version."""
        return self._manifest().get("notes", {})

    def folders(self) -> list[str]:
        """Return the paths of the subfolders in the current version."""
        return [self._location(part) for part in self._parts()]

    def current_folder(self) -> str:
        """Return the path of the most recently published subfolder."""
        if not self.versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self.folders()[-1]

    def unused_folders(self) -> list[str]:
        """List subfolders unused by the last two versions, for retention cleanup between runs."""
        retained = {
            part.name
            for version in self.versions[-2:]
            for part in self._parts(version + 1)
        }
        names = [
            f"_data/{name}" for name in Folder(self.spark, f"{self.path}/_data").names()
        ]
        return [f"{self.path}/{name}" for name in names if name not in retained]

    def _publish(
        self, part: Part, schema: StructType | None, notes: dict[str, Any]
    ) -> None:
        # Recover if a previous run committed its manifest but did not finish the renames.
        self._show_latest()
        self._commit(
            self.versions[-1] + 1 if self.versions else 0, [part], schema, notes
        )
        self._show_latest()

    def _show_latest(self) -> None:
        current_part = self._shown_part()
        if current_part is None and self._folder.has(CURRENT):
            raise FileExistsError(
                f"{self.path}/{CURRENT} isn't a version of this output"
            )
        for latest_part in set(self._parts()) - {current_part}:
            if current_part is not None:
                self._folder.rename(CURRENT, current_part.name)
            self._folder.rename(latest_part.name, CURRENT)

    def _shown_part(self) -> Part | None:
        """Return the part that was moved from ``_data`` to ``current``, if any."""
        if not self._folder.has(CURRENT):
            return None
        recent_parts = (
            part for v in reversed(self.versions[-2:]) for part in self._parts(v + 1)
        )
        return next(
            (part for part in recent_parts if not self._folder.has(part.name)), None
        )

    def _location(self, part: Part) -> str:
        return f"{self.path}/{CURRENT if part == self._shown_part() else part.name}"

    def _manifest(self, before: int | None = None) -> dict[str, Any]:
        candidates = (
            v for v in reversed(self.versions) if before is None or v < before
        )
        version = next(candidates, None)
        return (
            {}
            if version is None
            else json.loads(self._log.read_text(_manifest_name(version)))
        )

    def _parts(self, before: int | None = None) -> list[Part]:
        return [Part(**part) for part in self._manifest(before).get("parts", [])]

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if self.versions:
            schema = StructType.fromJson(self._manifest()["schema"])
        elif self._schema:
            schema = self._schema
        else:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        if not parts:
            return mark_staged(self.spark.createDataFrame([], schema).limit(0), 0)
        rows = self.spark.read.schema(schema).parquet(*map(self._location, parts))
        return mark_staged(rows, sum(part.n_rows for part in parts))

    def _write(self, rows: DataFrame, options: Mapping[str, int] | None = None) -> Part:
        name = _new_part_name()
        return Part(name, write_parquet(rows, f"{self.path}/{name}", options)["n_rows"])

    def _commit(
        self,
        version: int,
        parts: list[Part],
        schema: StructType | None,
        notes: dict[str, Any],
    ) -> None:
        manifest = {
            "parts": [part._asdict() for part in parts],
            "notes": notes,
            "schema": schema and schema.jsonValue(),
        }
        self._log.create_text(_manifest_name(version), json.dumps(manifest))
        self.versions.append(version)


def content_checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows, for use in version metadata."""
    # xxhash64 skips nulls, so add null flags to distinguish the same value in different columns.
    row_hash = F.xxhash64("*", *map(F.isnull, rows.columns))
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _new_part_name() -> str:
    return f"_data/{uuid.uuid4().hex}"
