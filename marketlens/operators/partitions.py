"""Repartitioning that keeps task size constant as the data grows.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that one task can get millions
of them, which take gigabytes in a hash table or a sort. These helpers size tasks by row count.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS = 500_000

# File names in a bucketed table include the bucket id.
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5,}\.c\d+[^/]*$")


def estimate_num_tasks(size: int) -> int:
    """Return the number of tasks needed to process `size` rows."""
    return math.ceil(size / TASK_ROWS)


def spread(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition `rows` by `keys` for a stage that processes about `size` rows in total.

    A subsequent aggregation, window or join on those keys needs no further shuffle. Data that fits
    in one task is returned unchanged.
    """
    num_tasks = estimate_num_tasks(size)
    if num_tasks <= 1 or not keys:
        return rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_id(rows: DataFrame, identifier: str) -> DataFrame:
    """Repartition a stored table by a nearly unique id, unless it is already bucketed.

    Map-side aggregation on such an id would buffer a whole scan task without reducing the shuffle.
    """
    files = rows.inputFiles()
    if files and _BUCKET_FILE_PATTERN.search(files[0]):
        return rows
    return spread(rows, [identifier], rows.count())
