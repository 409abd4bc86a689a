"""State tables that persist between job runs and are updated atomically.

A run writes plain Parquet to a new directory under ``versions/``. It commits by renaming a small
JSON manifest, which lists the directories of every table, into ``commits/``. Staged output files
are moved to their target only after the commit, and a restart completes an interrupted move.
Wherever a run fails, readers and the next run therefore see either all of its changes or none.

Nothing is ever deleted: :meth:`StateStore.superseded` and :meth:`StateStore.superseded_commits`
list the paths that are safe to remove. Concurrent writers are not supported.
"""

import copy
import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import accumulate, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktwerk.runtime.filesystem import FileSystem
from taktwerk.runtime.session import run_concurrently, create_local_dataframe
from taktwerk.sources.file_tree import merge_output

MAX_APPENDED_PARTS = 32
_FINISHED = "_FINISHED"


class CorruptStateError(RuntimeError):
    """Saved state is missing or unreadable. Starting over would duplicate or lose output."""


@dataclass
class _Commit:
    """A commit manifest. ``tables`` maps a name to its schema and parts (directory, byte size)."""

    version: int = 0
    folder: str = ""
    tables: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)
    loads: list = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class StateStore:
    """The latest committed state under ``root``. Opening validates it and publishes its outputs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self.files = FileSystem(spark, self.root)
        self._commit = self._read_latest_commit()
        self._verify()
        self._finish_outputs()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def next_run_no(self) -> int:
        """The 1-based number of the run that makes the next commit."""
        return self.version + 1

    @property
    def notes(self) -> dict:
        """Small JSON metadata values committed with the tables."""
        return self._commit.notes

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` is already committed, so that a rerun must be a no-op."""
        return load_id in self._commit.loads

    def read(
        self, name: str, parts: Iterable[date | str] | None = None
    ) -> DataFrame | None:
        """Read a table or selected parts, such as days. Return None if it was never written."""
        table = self._commit.tables.get(name)
        if table is None:
            return None
        requested = set(table["parts"] if parts is None else map(str, parts))
        keys = [
            key
            for key in table["parts"]
            if key in requested or _get_partition_day(key) in requested
        ]
        folders = [self.path(table["parts"][key]["folder"]) for key in sorted(keys)]
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def days(self, name: str) -> list[date]:
        """Return the sorted partition dates of a table partitioned by day."""
        return sorted(
            {
                date.fromisoformat(_get_partition_day(k))
                for k in self._commit.tables[name]["parts"]
            }
        )

    def including(
        self, name: str, new: DataFrame, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Union ``new`` with the stored rows of a table, if it exists."""
        stored = self.read(name, days)
        return new if stored is None else new.unionByName(stored)

    def begin(self) -> "Update":
        """Begin a transaction for one run."""
        return Update(self, copy.deepcopy(self._commit), self._apply)

    def superseded(self) -> list[str]:
        """List directories of earlier or aborted runs that the current state does not reference."""
        parts = [
            part
            for table in self._commit.tables.values()
            for part in table["parts"].values()
        ]
        referenced_folders = [self._commit.folder, *(part["folder"] for part in parts)]
        return [
            self.path("versions", name)
            for name in self.files.names(self.path("versions"))
            if name < _format_version(self.next_run_no)
            and not any(
                folder.startswith(f"versions/{name}") for folder in referenced_folders
            )
        ]

    def superseded_commits(self) -> list[str]:
        """List the commit files of earlier runs. Only the latest commit is ever read."""
        old_commits = (
            n
            for n in self.files.names(self.path("commits"))
            if n < _format_version(self.version)
        )
        return [self.path("commits", name) for name in old_commits]

    def path(self, *parts: str) -> str:
        """Build a path under the store's root."""
        return posixpath.join(self.root, *parts)

    def _read_latest_commit(self) -> _Commit:
        names = self.files.last_names_first(self.path("commits"))
        latest = next((name for name in names if name.endswith(".json")), None)
        if latest is None:
            return _Commit()
        path = self.path("commits", latest)
        try:
            commit = _Commit(**json.loads(self.files.read_bytes(path)))
        except (Py4JJavaError, TypeError, ValueError) as error:
            raise CorruptStateError(f"{path} is unreadable") from error
        if latest != f"{_format_version(commit.version)}.json":
            raise CorruptStateError(
                f"{path} does not describe the version it is named for"
            )
        return commit

    def _verify(self) -> None:
        for name, table in self._commit.tables.items():
            for part in table["parts"].values():
                folder = self.path(part["folder"])
                if (
                    not self.files.exists(folder)
                    or self.files.size(folder) != part["bytes"]
                ):
                    raise CorruptStateError(
                        f"files of {name} in {folder} are missing or changed"
                    )
        versions = self.files.last_names_first(self.path("versions"))
        for name in takewhile(
            lambda name: name > _format_version(self.next_run_no), versions
        ):
            if self.files.exists(self.path("versions", name, _FINISHED)):
                raise CorruptStateError(
                    f"the commit of the finished run {name} is missing"
                )

    def _finish_outputs(self) -> None:
        marker = self.path(self._commit.folder, _FINISHED)
        if not self.version or self.files.exists(marker):
            return
        for staging_dir, target in self._commit.outputs.items():
            if self.files.exists(self.path(staging_dir)):
                merge_output(self.spark, self.path(staging_dir), target)
        self.files.write_bytes(marker, b"")

    def _apply(self, commit: _Commit) -> None:
        temp_path = self.path(commit.folder, "commit.json")
        self.files.write_bytes(temp_path, json.dumps(asdict(commit)).encode())
        self.files.move(
            temp_path, self.path("commits", f"{_format_version(commit.version)}.json")
        )
        self._commit = commit
        self._finish_outputs()


class Update:
    """A transaction holding one run's changes. Tables it does not write are left unchanged."""

    def __init__(
        self, store: StateStore, draft: _Commit, apply: Callable[[_Commit], None]
    ) -> None:
        self._store = store
        self._next = draft
        self._apply = apply
        self._next.version += 1
        self._next.folder = (
            f"versions/{_format_version(self._next.version)}-{uuid.uuid4().hex[:12]}"
        )
        self._next.outputs = {}
        self._pending: list[Callable[[], None]] = []

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self._next.tables.pop(name, None)
        self.append(name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        still_needed: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a table, periodically compacting its small parts into the new one.

        During compaction, ``still_needed`` can filter out stored rows that readers no longer need.
        """
        parts, folder = self._table(name, df)
        if len(parts) >= MAX_APPENDED_PARTS:
            keys_to_compact = _select_parts_to_compact(parts)
            stored = self._store.read(name, keys_to_compact)
            stored = still_needed(stored) if still_needed else stored
            df = df.unionByName(stored, allowMissingColumns=True)
            for key in keys_to_compact:
                del parts[key]

        def write() -> None:
            df.write.parquet(self._store.path(folder))
            parts[_format_version(self._next.version)] = self._part(folder)

        self._pending.append(write)

    def replace_days(self, name: str, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``, which must have a ``day`` column."""
        parts = self._table(name, df)[0]
        replaced_days = set(map(str, days))
        for key in [key for key in parts if _get_partition_day(key) in replaced_days]:
            del parts[key]
        self.append_by_day(name, df)

    def append_by_day(self, name: str, df: DataFrame) -> None:
        """Append rows partitioned by their ``day`` column, so days can be read individually."""
        parts, folder = self._table(name, df)

        def write() -> None:
            rebalanced_df = df.withColumn("part", F.col("day")).hint(
                "rebalance", "part"
            )
            rebalanced_df.write.partitionBy("part").parquet(self._store.path(folder))
            for child in self._store.files.names(self._store.path(folder)):
                if child.startswith("part="):
                    key = f"{child.removeprefix('part=')}/{self._next.version}"
                    parts[key] = self._part(f"{folder}/{child}")

        self._pending.append(write)

    def add_output(self, target: str, write: Callable[[str], None]) -> None:
        """Queue ``write`` to stage files, which are moved to ``target`` after the commit.

        The target must be on the store's file system, and empty before the store's first run.
        """
        if not self._store.version and self._store.files.names(target):
            raise CorruptStateError(
                f"{target} holds output, but {self._store.root} has no state"
            )
        staging_dir = f"{self._next.folder}/output-{len(self._next.outputs)}"
        self._next.outputs[staging_dir] = self._store.files.qualified(target)
        self._pending.append(lambda: write(self._store.path(staging_dir)))

    def note(self, **values) -> None:
        """Add small JSON metadata values to the commit."""
        self._next.notes.update(values)

    def write(self) -> None:
        """Run the pending writes. They are not visible until the commit."""
        pending, self._pending = self._pending, []
        run_concurrently(self._store.spark, *pending)

    def commit(self, load_id: str | None = None) -> None:
        """Run any pending writes and commit all changes atomically."""
        self.write()
        if load_id is not None:
            self._next.loads.append(load_id)
        self._apply(self._next)

    def _table(self, name: str, df: DataFrame) -> tuple[dict, str]:
        table = self._next.tables.setdefault(name, {"parts": {}})
        table["schema"] = df.schema.jsonValue()
        return table["parts"], f"{self._next.folder}/{name}"

    def _part(self, folder: str) -> dict:
        return {
            "folder": folder,
            "bytes": self._store.files.size(self._store.path(folder)),
        }


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``day`` values. Low cardinality makes them safe to collect."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def _select_parts_to_compact(parts: dict) -> list[str]:
    """Select as many parts as possible such that their total size is at least twice the largest."""
    keys = sorted(parts, key=lambda key: parts[key]["bytes"])
    sizes = [parts[key]["bytes"] for key in keys]
    counts = [
        n for n, total in enumerate(accumulate(sizes), 1) if 2 * sizes[n - 1] <= total
    ]
    return keys[: max(counts, default=0)]


def _get_partition_day(part_key: str) -> str:
    return part_key.partition("/")[0]


def _format_version(version: int) -> str:
    return f"{version:010}"
