"""Table fingerprints, and a cache of small results that stay valid until a table's files change.

The cache is stored in the checkpoint folder, so it is shared across jobs and sessions. It is safe
to delete, as missing entries are recomputed.
"""

import json
import re
import uuid
from collections.abc import Callable
from hashlib import sha256
from typing import Any
from urllib.parse import unquote
from weakref import WeakSet

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from marketlens.sources.files import (
    list_file_versions,
    list_folder,
    read_text,
    write_text,
)
from marketlens.sources.scratch import get_checkpoint_folder

_COMPLETION_MARKER = ".complete"
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")

_whole_tables: WeakSet[DataFrame] = WeakSet()


def mark_whole_table(rows: DataFrame) -> DataFrame:
    """Mark `rows` as an unfiltered scan of its files. Derived DataFrames are not marked."""
    _whole_tables.add(rows)
    return rows


def fingerprint(rows: DataFrame) -> str | None:
    """Return a digest of a table's schema and its file paths, sizes and modification times.

    Only file metadata is read. Returns None for DataFrames not marked with `mark_whole_table`,
    since their input files alone do not determine their contents.
    """
    files = sorted(rows.inputFiles()) if rows in _whole_tables else []
    if not files:
        return None
    paths = files if len(files) == 1 else {file.rpartition("/")[0] for file in files}
    patterns = (_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(path)) for path in paths)
    versions_df = list_file_versions(rows.sparkSession, *patterns)
    hashes = versions_df.select(xxhash64(*versions_df.columns)).toArrow()[0]
    return _digest([rows.dtypes, files, sorted(hashes.to_pylist())])


def get_or_compute(rows: DataFrame, cache_key: str, compute: Callable[[], Any]) -> Any:
    """Return the cached result for `cache_key`, computing it once per fingerprint of `rows`.

    `compute` must return a small, JSON-serializable value.
    """
    if (table_fingerprint := fingerprint(rows)) is None:
        return compute()
    spark = rows.sparkSession
    folder = f"{get_checkpoint_folder(spark)}/remembered/{_digest([table_fingerprint, cache_key])}"
    for name in list_folder(spark, folder):
        if name.endswith(_COMPLETION_MARKER):
            return json.loads(
                read_text(spark, f"{folder}/{name.removesuffix(_COMPLETION_MARKER)}")
            )
    # Concurrent jobs each write their own file, then add a marker once the write is complete.
    result = compute()
    result_path = f"{folder}/{uuid.uuid4().hex}.json"
    write_text(spark, result_path, json.dumps(result))
    write_text(spark, result_path + _COMPLETION_MARKER)
    return result


def _digest(parts: list) -> str:
    return sha256(json.dumps(parts).encode()).hexdigest()
