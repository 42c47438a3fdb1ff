"""List the files in a directory, including those that Spark's readers silently skip."""

import logging
from collections.abc import Callable, Iterable
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

from spatewatch.filesystem import FileSystem, base_name
from spatewatch.workspace import make_temp_path

log = logging.getLogger(__name__)


def list_files(
    spark: SparkSession, folder: str, name_filter: Callable[[str], bool]
) -> tuple[list[str], list[str]]:
    """Recursively list files, returning those that match ``name_filter`` and the visible ones that do not.

    Writers keep in-progress output in dotfiles and hidden directories, so matches there are logged
    and skipped. A leading underscore in the file's own name does not exclude a match.
    """
    fs = FileSystem(spark, folder)
    root = fs.qualified(folder)
    paths = list(chain.from_iterable(fs.levels(folder)))
    matched_paths, unmatched_paths = [], []
    for path in sorted(set(paths) - {path.rpartition("/")[0] for path in paths}):
        *parent_dirs, name = path.removeprefix(root).split("/")
        is_hidden = name.startswith(".") or any(map(_is_hidden_from_spark, parent_dirs))
        if name_filter(name) and is_hidden:
            log.warning("Leaving out the hidden file %s", path)
        elif name_filter(name):
            matched_paths.append(path)
        elif not is_hidden and not _is_hidden_from_spark(name):
            unmatched_paths.append(path)
    return matched_paths, unmatched_paths


def stage_readable_copies(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """Copy files that Spark treats as hidden to the shared temp directory. Return a map of copy to original path."""
    original_by_copy = {}
    for path in paths:
        if _is_hidden_from_spark(base_name(path)):
            staged_path = f"{make_temp_path(spark, 'renamed')}/copy{base_name(path)}"
            staging_fs = FileSystem(spark, staged_path)
            staging_fs.copy_from(FileSystem(spark, path), path, staged_path)
            original_by_copy[staging_fs.qualified(staged_path)] = path
    return original_by_copy


def scanned_path() -> Column:
    """Return the row's source path, URL-decoded to match file listings. Filtering on it prunes the other files."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _is_hidden_from_spark(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name
