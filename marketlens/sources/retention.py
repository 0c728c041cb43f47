"""Clean up table data and commit files that a long-running job wrote and later superseded."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from marketlens.sources.filesystem import OwnedPath, ScratchFolder

RETAINED_COMMITS_KEY = "spark.marketlens.keptCommits"
DEFAULT_RETAINED_COMMITS = 5


@dataclass
class _WriteRecord:
    number: int
    commit: OwnedPath | None
    folder: ScratchFolder
    # Maps each data path in this write to the last commit version that referenced it.
    last_used: dict[str, int]


@dataclass
class WriteTracker:
    """Tracks this process's writes to one table. Files from earlier runs are never deleted."""

    _writes: list[_WriteRecord] = field(default_factory=list)

    def add(
        self,
        version: int,
        commit_file: OwnedPath,
        data_dir: ScratchFolder,
        paths: Iterable[str],
    ) -> None:
        """Record a commit and the data paths it wrote, as listed in the commit file."""
        self._writes.append(
            _WriteRecord(version, commit_file, data_dir, dict.fromkeys(paths, version))
        )

    def retire(
        self, version: int, active_paths: Collection[str], retained_commits: int
    ) -> None:
        """Delete expired commit files and data unused by the last ``retained_commits`` commits.

        ``version`` is the latest commit, and ``active_paths`` are the data paths it references.
        """
        cutoff_version = version - max(retained_commits, 1)
        for write in list(self._writes):
            for path, last_used in list(write.last_used.items()):
                if path in active_paths:
                    write.last_used[path] = version
                elif last_used <= cutoff_version:
                    write.folder.remove(path.partition("/")[2])
                    del write.last_used[path]
            if write.commit and write.number <= cutoff_version:
                write.commit.remove()
                write.commit = None
            if not write.commit and not write.last_used:
                write.folder.remove()
                self._writes.remove(write)
