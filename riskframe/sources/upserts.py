"""Key-based upserts into a stored table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.operators.joins import lookup
from riskframe.sources.files import FileSystemClient
from riskframe.sources.store import Store, empty_table

# Maximum number of lookup keys to push down to the scan, where Parquet statistics can skip non-matching pages.
MAX_FILTER_KEYS = 1000


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as layers where the newest takes precedence.

    An upsert writes only the changed rows. When the layer count exceeds ``max_layers``, the newest layers are
    compacted, along with each older layer no larger than their combined size. A row is therefore rewritten a
    logarithmic number of times, and the base layer only after an equal volume of changes. Upserts are idempotent.

    Layers written by this instance are deleted ``retention`` writes after being superseded, giving active readers
    time to finish. Layers from earlier runs are never deleted.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        schema: StructType,
        max_layers: int = 16,
        retention: int = 8,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.max_layers = max_layers
        self.retention = retention
        self._files = FileSystemClient(store.spark, store.root)
        self._writes_since_live: dict[str, int] = {}

    def exists(self) -> bool:
        return self.store.latest(self.name) is not None

    def note(self) -> dict:
        """Return the commit metadata of the latest write."""
        latest = self.store.latest(self.name)
        return latest.note if latest else {}

    def replace(self, df: DataFrame, **metadata: object) -> None:
        self._write(df, {}, metadata)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys."""
        layers = self._write(df, self._layers(), {})
        if len(layers) > self.max_layers:
            to_compact = dict([layers.popitem(), layers.popitem()])
            while layers and next(reversed(layers.values())) <= sum(
                to_compact.values()
            ):
                to_compact.update([layers.popitem()])
            self._write(
                self._overlaid([self._layer(name) for name in reversed(to_compact)]),
                layers,
                {},
            )

    def read(self) -> DataFrame:
        return self._overlaid([self._layer(name) for name in self._layers()])

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``, which must be materialized and have unique keys."""
        if not self.exists():
            return self.read()
        keys_df = lookup_df.select(self.keys)
        key_values = [row[0] for row in keys_df.limit(MAX_FILTER_KEYS + 1).collect()]
        key_filter = (
            F.col(self.keys[0]).isin(key_values)
            if len(key_values) <= MAX_FILTER_KEYS
            else F.lit(True)
        )
        candidates_df = self._overlaid(
            [self._layer(name).filter(key_filter) for name in self._layers()]
        )
        return lookup(candidates_df, keys_df, self.keys, "inner").select(
            self.schema.names
        )

    def _layers(self) -> dict[str, int]:
        """Map each active layer's directory name to its size in bytes, oldest first."""
        metadata = self.note()
        if metadata and "layers" not in metadata:
            raise ValueError(
                f"{self.store.path(self.name)} does not list its layers; use a new output folder"
            )
        return metadata.get("layers", {})

    def _layer(self, name: str) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(
            self.store.path(f"{self.name}/{name}")
        )

    def _overlaid(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) < 2:
            return layers[0] if layers else empty_table(self.store.spark, self.schema)
        base_df, *deltas = layers
        updates_df = reduce(
            DataFrame.union,
            (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(deltas)),
        )
        latest_df = updates_df.groupBy(self.keys).agg(
            F.max_by(F.struct(*self.schema.names), "_layer").alias("_row")
        )
        unchanged_df = base_df.join(latest_df, self.keys, "left_anti").select(
            self.schema.names
        )
        return unchanged_df.union(latest_df.select("_row.*"))

    def _write(
        self, df: DataFrame, existing_layers: dict[str, int], metadata: dict
    ) -> dict[str, int]:
        """Add a layer to ``existing_layers``. Its commit marker lists all active layers, so the switch is atomic."""
        layers = dict(existing_layers)
        with self.store.writing(self.name, {**metadata, "layers": layers}) as path:
            df.select(self.schema.names).sortWithinPartitions(*self.keys).write.parquet(
                path
            )
            layers[PurePosixPath(path).name] = self._files.size(path)
        self._writes_since_live[path] = 0
        for stale_path in [
            p for p in self._writes_since_live if PurePosixPath(p).name not in layers
        ]:
            self._writes_since_live[stale_path] += 1
            if self._writes_since_live[stale_path] > self.retention:
                self._files.remove(stale_path)
                del self._writes_since_live[stale_path]
        return layers
