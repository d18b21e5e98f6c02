"""Atomic replacement of a table or a set of tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ampyard.sources import files
from ampyard.sources.schemas import as_struct, conform_to_schema
from ampyard.sources.tables import Table

_RELEASE_PREFIX = "release-"
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Releases:
    """Numbered release directories. Readers use the latest one that contains the published marker.

    If a job fails before writing the marker, the previous release stays current and intact. Assumes a
    single writer at a time. Cleanup of superseded releases is left to the storage retention policy.
    """

    spark: SparkSession
    folder: str

    def current(self) -> str | None:
        """Return the directory of the latest published release, or None if there is none."""
        paths = (f"{self.folder}/{name}" for name in reversed(self._names()))
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
            ),
            None,
        )

    def draft(self) -> str:
        """Return the directory path for the next release."""
        latest_number = max(
            (int(name.removeprefix(_RELEASE_PREFIX)) for name in self._names()),
            default=0,
        )
        return f"{self.folder}/{_RELEASE_PREFIX}{latest_number + 1:08d}"

    def publish(self, draft_dir: str) -> None:
        """Publish a fully written draft by writing its marker file."""
        files.write_text(self.spark, draft_dir, _PUBLISHED_MARKER, "")

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.folder)
            if name.startswith(_RELEASE_PREFIX)
        ]


class ReleasedTable:
    """A table that is always replaced in full. The new rows can safely be derived from the current ones."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, schema: str):
        self._releases = Releases(spark, f"{base_dir}/{name}")
        self._schema = schema

    def exists(self) -> bool:
        return self._releases.current() is not None

    def read(self) -> DataFrame:
        release_dir = self._releases.current()
        if release_dir is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._releases.folder}"
            )
        return self._table(release_dir).read()

    def replace(self, df: DataFrame) -> int:
        """Publish `df` as the full table and return the number of rows written."""
        draft_dir = self._releases.draft()
        row_count = self._table(draft_dir).replace(df)
        self._releases.publish(draft_dir)
        return row_count

    def _table(self, release_dir: str) -> Table:
        return Table(self._releases.spark, release_dir, "rows", self._schema)


class VersionedTable(ReleasedTable):
    """A released table with version columns that record which delivery each row came from."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        version_schema: str,
    ):
        super().__init__(spark, base_dir, name, f"{schema}, {version_schema}")
        self.version = as_struct(version_schema).names

    def read(self) -> DataFrame:
        return self.read_with_version().drop(*self.version)

    def read_with_version(self) -> DataFrame:
        return super().read()

    def replace(self, df: DataFrame) -> int:
        """Publish `df`, filling missing version columns with nulls. Such rows count as older than any delivery."""
        return super().replace(
            conform_to_schema(
                df, self._schema, absent=set(self.version) - set(df.columns)
            )
        )
