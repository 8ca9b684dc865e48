"""Reconstruct dataset snapshots from the rows of all writes and the commit log."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from evenkeel.session import create_small_dataframe

OVERWRITE = "overwrite"
APPEND = "append"


class UnknownVersionError(LookupError):
    """Raised when the requested version of a table or dataset was never committed."""


@dataclass(frozen=True)
class Commit:
    """A completed write."""

    commit_id: int
    version_no: int
    write_mode: str
    committed_at: datetime


def micros_to_datetime(epoch_micros: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=epoch_micros)


@dataclass(frozen=True)
class History:
    """The full write history of a dataset.

    Attributes:
        rows: the rows of all writes, each with its ``commit_id``. May include rows from failed writes,
            which have no commit and are excluded from every snapshot.
    """

    dataset: str
    rows: DataFrame
    commits: tuple[Commit, ...]

    @classmethod
    def from_log(
        cls, dataset: str, rows: DataFrame, commit_log: DataFrame
    ) -> "History":
        """Build the dataset's history from ``rows`` and ``commit_log``, which has one row per write of any size."""
        dataset_log = commit_log.filter(col("dataset") == dataset)
        entries = dataset_log.select(
            "commit_id", "version_no", "write_mode", unix_micros("committed_at")
        )
        commits = [
            Commit(*entry[:3], micros_to_datetime(entry[3]))
            for entry in entries.collect()
        ]
        return cls(
            dataset, rows, tuple(sorted(commits, key=lambda commit: commit.version_no))
        )

    @property
    def versions(self) -> list[int]:
        return sorted({commit.version_no for commit in self.commits})

    @property
    def latest(self) -> int | None:
        return max(self.versions, default=None)

    def base_of(self, version: int) -> int:
        """Return the version of the last overwrite at or before ``version``, or the first version if there is none."""
        overwrite_versions = (
            c.version_no for c in self.commits if c.write_mode == OVERWRITE
        )
        return max(
            (v for v in overwrite_versions if v <= version), default=self.versions[0]
        )

    def commits_in(self, version: int | None) -> list[Commit]:
        """Return the commits that make up the snapshot at ``version``."""
        if version not in self.versions:
            raise UnknownVersionError(f"{self.dataset} has no version {version}")
        base_version = self.base_of(version)
        return [
            commit
            for commit in self.commits
            if base_version <= commit.version_no <= version
        ]

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the rows visible at ``version`` (default: latest), with a leading ``written_version`` column."""
        commits = self.commits_in(self.latest if version is None else version)
        return self.rows_of(commits)

    def rows_of(self, commits: Iterable[Commit]) -> DataFrame:
        """Return the rows written by ``commits``, with a leading ``written_version`` column."""
        return self._labelled(
            "written_version", [(c.commit_id, c.version_no) for c in commits]
        )

    def snapshots(self, label_column: str, versions: Mapping[int, int]) -> DataFrame:
        """Read several snapshots in one scan. ``versions`` maps each value of ``label_column`` to a version."""
        commit_labels = [
            (c.commit_id, label)
            for label, version in versions.items()
            for c in self.commits_in(version)
        ]
        return self._labelled(label_column, commit_labels)

    def _labelled(self, column: str, commit_labels: list[tuple[int, int]]) -> DataFrame:
        labels = create_small_dataframe(
            self.rows.sparkSession, commit_labels, f"commit_id bigint, {column} bigint"
        )
        # Filtering on literal commit IDs lets the scan prune the files of other writes.
        filtered = self.rows.filter(
            col("commit_id").isin(sorted({commit_id for commit_id, _ in commit_labels}))
        )
        return filtered.join(labels, "commit_id").select(
            column, *self.rows.drop("commit_id").columns
        )
