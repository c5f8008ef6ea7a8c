"""Crash-safe table overwrites that always leave one complete version readable.

The new version is staged in ``_versions/<name>/<time>/incoming``. Once it is fully written, it is swapped with
the old version in idempotent steps. The new version's marker file records the state of the swap:

=============  ===============================================  ======================
Marker         Action                                           Complete version
=============  ===============================================  ======================
``clearing``   Move the old version to ``<time>/replaced``.     ``<time>/incoming``
``filling``    Move the new version to the table path.          ``<time>/replaced``
``_SUCCESS``   None; the swap is complete.                      the table path
=============  ===============================================  ======================

Directory moves need not be atomic, and on object stores they are not. Readers never modify anything; the next
writer completes an interrupted swap. Only one writer at a time is supported. Versions are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from groundtime.session import make_timestamped_name
from groundtime.sources.files import exists, list_names, move, write_new_file

COMPLETE_MARKER = "_SUCCESS"

_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging-")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed, based on the success marker, which is written last."""
    return exists(spark, f"{path}/{COMPLETE_MARKER}")


def resolve_complete_path(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the table's complete version, or None. It differs from ``path`` only mid-swap."""
    if is_complete(spark, path):
        return str(path)
    for swap in _list_swap_dirs(spark, path)[-1:]:
        if exists(spark, f"{swap}/clearing"):
            return f"{swap}/incoming"
        if exists(spark, f"{swap}/filling") and is_complete(spark, swap):
            return f"{swap}/replaced"
    return None


def require_complete_path(spark: SparkSession, path: str) -> str:
    """Like :func:`resolve_complete_path`, but raise ``FileNotFoundError`` if the table is missing or incomplete."""
    if complete_path := resolve_complete_path(spark, path):
        return complete_path
    raise FileNotFoundError(
        f"The table at {path} {'was never finished' if exists(spark, path) else 'is missing'}"
    )


def list_previous_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of the table's complete previous versions, oldest first."""
    swaps = (swap for swap in _list_swap_dirs(spark, path) if is_complete(spark, swap))
    return [
        f"{swap}/replaced" for swap in swaps if not exists(spark, f"{swap}/clearing")
    ]


@contextmanager
def replacing(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Yield an empty output location, and publish the table written there to ``path`` if the block succeeds.

    Raise ``FileExistsError`` if ``path`` contains non-table files, so a wrong path cannot displace unrelated data.
    """
    for swap in _list_swap_dirs(spark, path)[-1:]:
        _finish_swap(spark, swap, path)
    allowed_prefixes = _SPARK_OUTPUT_PREFIXES + tuple(
        f"{column}=" for column in partition_by
    )
    existing_names = list_names(spark, path)
    if unexpected_names := [
        name for name in existing_names if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not a table and will not be replaced; it holds {unexpected_names[0]}"
        )

    swap = f"{_versions_dir(path)}/{make_timestamped_name('swap')}"
    write_path = f"{swap}/incoming" if existing_names else str(path)
    yield write_path
    # The cluster may be configured not to write success markers.
    if not is_complete(spark, write_path):
        write_new_file(spark, f"{write_path}/{COMPLETE_MARKER}", b"")
    if existing_names:
        move(spark, f"{write_path}/{COMPLETE_MARKER}", f"{swap}/clearing")
        _finish_swap(spark, swap, path)


def _finish_swap(spark: SparkSession, swap: str, path: str) -> None:
    if exists(spark, f"{swap}/clearing"):
        move(spark, f"{path}/{COMPLETE_MARKER}", f"{swap}/{COMPLETE_MARKER}")
        move(spark, path, f"{swap}/replaced")
        move(spark, f"{swap}/clearing", f"{swap}/filling")
    if exists(spark, f"{swap}/filling"):
        move(spark, f"{swap}/incoming", path)
        move(spark, f"{swap}/filling", f"{path}/{COMPLETE_MARKER}")


def _versions_dir(path: str) -> str:
    parent, separator, table_name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}_versions/{table_name}"


def _list_swap_dirs(spark: SparkSession, path: str) -> list[str]:
    versions_dir = _versions_dir(path)
    return [f"{versions_dir}/{name}" for name in list_names(spark, versions_dir)]
