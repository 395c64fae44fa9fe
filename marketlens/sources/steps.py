"""A cache of materialized intermediate results, shared across separate requests."""

from collections import defaultdict

from pyspark.sql import DataFrame

from marketlens.session import run_concurrently
from marketlens.sources.fingerprints import fingerprint
from marketlens.sources.scratch import materialize, release


class SharedSteps:
    """Context manager that materializes each step once per version of its source files."""

    def __init__(self) -> None:
        self._stored: dict[tuple[str, ...], list[tuple[DataFrame, DataFrame]]] = (
            defaultdict(list)
        )

    def __enter__(self) -> "SharedSteps":
        return self

    def __exit__(self, *_: object) -> None:
        release(*(table for entries in self._stored.values() for _, table in entries))
        self._stored.clear()

    def share(self, df: DataFrame, *sources: DataFrame) -> DataFrame:
        """Return the cached result of `df`, which must depend only on the full tables `sources`.

        The result is materialized on first use, and reused for equivalent plans until a source
        file is added, changed or removed. If a source has no fingerprint, such as a view, `df` is
        returned uncached.
        """
        fingerprints = run_concurrently(df.sparkSession, fingerprint, sources)
        if None in (cache_key := tuple(fingerprints.values())):
            return df
        for cached_plan, table in self._stored[cache_key]:
            if df.sameSemantics(cached_plan):
                return table
        self._stored[cache_key].append((df, table := materialize(df)))
        return table
