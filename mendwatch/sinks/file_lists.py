"""Symlink manifests at fixed paths that list a table's current files, for engines that read it as an external table.

    symlink_manifest/files.txt                          all data files, one per line
    partition_manifests/year=2023/month=7/files.txt     one partition's files; empty if it no longer has rows

Each manifest is replaced with a single rename. The table-level manifest is written last, so it indicates which
partition manifests are up to date.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from mendwatch.storage import Location

WRITE_COLUMN = "_write"
MANIFEST_FILENAME = "files.txt"


def name_in_table(path: str) -> str:
    """Return a data file's path starting at its write ID, regardless of the format of the table's base path."""
    return path.rpartition(f"/{WRITE_COLUMN}=")[2]


def _group_by_partition(paths: Sequence[str]) -> dict[str, list[str]]:
    files_by_partition = defaultdict(list)
    for path in sorted(paths):
        if partition_dirs := name_in_table(path).split("/")[1:-1]:
            files_by_partition["/".join(partition_dirs)].append(path)
    return files_by_partition


class FileManifests:
    def __init__(self, table: Location):
        self._staging = table / "manifests"
        self._whole = table / "symlink_manifest" / MANIFEST_FILENAME
        self._partitions = table / "partition_manifests"

    def all_files(self) -> list[str]:
        return self._whole.read_text().splitlines()

    def per_partition(self) -> dict[str, list[str]]:
        """Return the files in each partition manifest, keyed by partition path, such as year=2023/month=7."""
        return {
            name: (self._partitions / name / MANIFEST_FILENAME).read_text().splitlines()
            for name in self._listed()
        }

    def renew(self, files: Sequence[str], previous_files: Sequence[str]) -> None:
        """Regenerate the manifests for `files`. If they still match `previous_files`, skip unchanged partitions."""
        current = _group_by_partition(files)
        if (
            previous_files
            and self._whole.exists()
            and self.all_files() == list(previous_files)
        ):
            previous = _group_by_partition(previous_files)
            stale = {
                name
                for name in {*current, *previous}
                if current.get(name) != previous.get(name)
            }
        else:
            stale = {*current, *self._listed()}
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: self._put(
                        self._partitions / name / MANIFEST_FILENAME,
                        current.get(name, []),
                    ),
                    stale,
                )
            )
        self._put(self._whole, files)

    def _listed(self) -> list[str]:
        paths = self._partitions.data_files() if self._partitions.exists() else []
        return [
            path.rpartition("/partition_manifests/")[2].removesuffix(
                f"/{MANIFEST_FILENAME}"
            )
            for path in paths
        ]

    def _put(self, target: Location, files: Sequence[str]) -> None:
        staging_file = self._staging / f"_staged-{uuid4().hex}"
        staging_file.write_text("".join(f"{path}\n" for path in files))
        staging_file.rename(target, overwrite=True)
