"""Versioned job outputs whose writes are safe to retry or interrupt.

Each write goes to a new numbered directory and is committed only once its ``_commit.json`` exists.
Readers therefore never see partial writes, a rerun can supersede an output that is still being
read, and nothing is ever deleted. Each output supports only one writer at a time.

Small appends can be merged by tiered compaction into commits that supersede them. Opening an
output requires one directory listing and does not access superseded directories.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.session import run_together
from halfstar.sources import folders

COMMIT_MARKER = "_commit.json"
FULL, ADDED, MERGED = "full", "added", "merged"
COMMIT_DIR_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<kind>{FULL}|{ADDED}|{MERGED})(?:-(?P<label>[\w.-]+))?",
    re.ASCII,
)


@dataclass(frozen=True)
class Commit:
    """A single write: a full snapshot, an append, or a compaction of the latest appends.

    A compaction's label holds its tier and the first commit number it supersedes, e.g. ``2.18``.
    """

    path: str
    number: int
    kind: str
    label: str | None

    @property
    def tier(self) -> int:
        """The number of times this commit's rows have been compacted."""
        return int(self.label.split(".")[0]) if self.kind == MERGED else 0

    @property
    def first_number(self) -> int:
        """The first commit number covered by this commit."""
        if self.kind == MERGED:
            return int(self.label.split(".")[1])
        return 0 if self.kind == FULL else self.number


class CommitLog:
    """An output's commits as of when it was opened, plus those made through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        matches = filter(
            None, map(COMMIT_DIR_PATTERN.fullmatch, folders.list_dir(spark, folder))
        )
        attempts = [
            Commit(
                f"{folder}/{match.string}",
                int(match["number"]),
                match["kind"],
                match["label"],
            )
            for match in matches
        ]
        self._last_number = max((attempt.number for attempt in attempts), default=0)
        self._additions: dict[str | None, list[Commit]] = defaultdict(list)
        self._current: list[Commit] = []
        for attempt in sorted(attempts, key=attrgetter("number"), reverse=True):
            if attempt.kind == ADDED:
                self._additions[attempt.label].append(attempt)
            superseded = (
                self._current and attempt.number >= self._current[0].first_number
            )
            if not superseded and self._is_finished(attempt):
                self._current.insert(0, attempt)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current)

    def has(self, label: str) -> bool:
        """Return whether an append with this label was committed, even if since superseded."""
        return any(map(self._is_finished, self._additions.get(label, ())))

    def current(self) -> list[Commit]:
        """Return the active commits: the latest snapshot, if any, and the data appended since."""
        if not self._current:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self._current

    def latest_path(self) -> str:
        """Return the directory of the latest commit."""
        return self.current()[-1].path

    def details(self) -> dict:
        """Return the metadata of the latest commit."""
        return folders.read_json(self.spark, f"{self.latest_path()}/{COMMIT_MARKER}")

    def commit(
        self,
        write_fn: Callable[[str], object],
        metadata: dict | None = None,
        kind: str = FULL,
        label: str | None = None,
    ) -> None:
        """Call ``write_fn`` with a new directory path, then write the commit marker there."""
        name = f"{self._last_number + 1:06d}-{kind}" + (
            "" if label is None else f"-{label}"
        )
        if not COMMIT_DIR_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        self._last_number += 1
        path = f"{self.folder}/{name}"
        write_fn(path)
        folders.write_json(self.spark, f"{path}/{COMMIT_MARKER}", metadata or {})
        commit = Commit(path, self._last_number, kind, label)
        self._current = [
            *(old for old in self._current if old.number < commit.first_number),
            commit,
        ]
        if kind == ADDED:
            self._additions[label].append(commit)

    def _is_finished(self, attempt: Commit) -> bool:
        return folders.exists(self.spark, f"{attempt.path}/{COMMIT_MARKER}")


class StoredTable(CommitLog):
    """An output whose commits contain Parquet files with a common schema."""

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before rows arrive."""
        if not self.exists():
            self.commit(lambda path: None, {"schema": schema.jsonValue()})

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.commit(df.write.parquet, {"schema": df.schema.jsonValue()})

    def append(self, df: DataFrame, label: str, **metadata: object) -> None:
        """Append rows idempotently, skipping the write if ``label`` is already committed.

        If the rows are deltas, ``metadata`` must give :func:`read_stored_table` either the
        aggregation keys (``summed_by``) or the ``reader`` that can apply them.
        """
        if not self.has(label):
            self.commit(
                df.write.parquet,
                {"schema": df.schema.jsonValue(), **metadata},
                ADDED,
                label,
            )

    def merge_additions(self, merge_factor: int) -> None:
        """Compact appends into the next tier whenever a tier reaches ``merge_factor`` commits.

        This keeps both the number of commits to read and write amplification logarithmic.
        """
        while True:
            latest = [commit for commit in self.current() if commit.kind != FULL][
                -merge_factor:
            ]
            if len(latest) < merge_factor or latest[0].tier > latest[-1].tier:
                return
            write_fn = self.read(latest).hint("rebalance").write.parquet
            label = f"{latest[-1].tier + 1}.{latest[0].first_number}"
            self.commit(write_fn, self.details(), MERGED, label)

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """Read the current table, or only the given ``commits``."""
        paths = [
            commit.path for commit in (self.current() if commits is None else commits)
        ]
        return self.spark.read.schema(
            StructType.fromJson(self.details()["schema"])
        ).parquet(*paths)


def write_stored(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, folder)
    table.replace(df)
    return table.read()


def read_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table in ``folder``, aggregating running sums to one row per key."""
    table = StoredTable(spark, folder)
    metadata = table.details()
    if "reader" in metadata:
        raise ValueError(
            f"{folder} holds changes that only {metadata['reader']} can apply"
        )
    return (
        summed_by(table.read(), metadata["summed_by"])
        if "summed_by" in metadata
        else table.read()
    )


def summed_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def write_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``folder/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_stored, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_together(spark, *writes)))


def save_document(spark: SparkSession, content: dict, folder: str) -> None:
    """Save a small JSON document, such as a vocabulary or a job's settings."""
    CommitLog(spark, folder).commit(lambda path: None, content)


def load_document(spark: SparkSession, folder: str) -> dict:
    """Load the latest document saved in ``folder``."""
    return CommitLog(spark, folder).details()
