"""Output storage for resumable jobs. Every result is stored in numbered versions."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.columns import IS_TRAIN, TARGET
from riskframe.runtime import compiled_methods, run_concurrently, new_scratch_path
from riskframe.sources.files import FileSystemClient
from riskframe.sources.tables import CSV_OPTIONS, union_train_test
from riskframe.sources.versions import Version, VersionedDirectory

log = logging.getLogger(__name__)

SPLITS = ("train", "test")


class Store:
    """Versioned store of named results under ``root``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self._files = FileSystemClient(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> Iterator[Version]:
        """Iterate over the complete versions of a result, newest first."""
        return self._versions(name).complete()

    def latest(self, name: str) -> Version | None:
        return next(self.versions(name), None)

    def location(self, name: str) -> str:
        """Return the directory of a result's latest complete version."""
        return self._versions(name).newest_path()

    def is_current(self, name: str, metadata: dict) -> bool:
        """Return whether the latest complete version was written with the given metadata."""
        version = self.latest(name)
        return version is not None and version.note == json.loads(
            json.dumps(metadata, default=str)
        )

    @contextmanager
    def writing(self, name: str, metadata: dict | None = None) -> Iterator[str]:
        """Yield the directory for a new version, and mark it complete if the block exits without an error."""
        versions = self._versions(name)
        path = versions.unused_path()
        yield path
        versions.mark_complete(path, metadata or {})
        log.info("Wrote %s", path)

    def save(self, name: str, df: DataFrame, metadata: dict | None = None) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads the written files."""
        with self.writing(name, metadata) as path, compiled_methods(df.sparkSession):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: dict,
        force: bool = False,
    ) -> DataFrame:
        """Reuse a table that was built from the same ``inputs``, or build and save it."""
        if not force and self.is_current(name, inputs):
            log.info("Reusing %s", self.location(name))
            return self.load(name)
        return self.save(name, build(), inputs)

    def save_sides(
        self, name: str, combined_df: DataFrame, metadata: dict | None = None
    ) -> DataFrame:
        """Write the applicant splits to ``NAME/train`` and ``NAME/test`` (without the target); return their union."""
        train_df = combined_df.filter(F.col(IS_TRAIN)).drop(IS_TRAIN)
        test_df = combined_df.filter(~F.col(IS_TRAIN)).drop(IS_TRAIN, TARGET)
        writes = (
            partial(self.save, f"{name}/{split}", df, metadata)
            for split, df in zip(SPLITS, (train_df, test_df))
        )
        return union_train_test(*run_concurrently(self.spark, writes))

    def load_sides(self, name: str) -> DataFrame:
        return union_train_test(*(self.load(f"{name}/{split}") for split in SPLITS))

    def stage_sides(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: dict,
        force: bool = False,
    ) -> DataFrame:
        """Like :meth:`stage`, for the train and test splits written by :meth:`save_sides`."""
        if not force and all(
            self.is_current(f"{name}/{split}", inputs) for split in SPLITS
        ):
            return self.load_sides(name)
        return self.save_sides(name, build(), inputs)

    def load_all(self, name: str, schema: StructType) -> DataFrame:
        """Read all complete versions of an append-only table that gains one version per delivery."""
        paths = [version.path for version in self.versions(name)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def save_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table of any size as CSV part files."""
        with self.writing(name) as path:
            df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)

    def save_report(
        self, name: str, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> None:
        """Write a human-readable report as a single CSV file, sorted by ``sort_columns``."""
        single_partition_df = df.repartition(1)
        self.save_csv(
            name,
            (
                single_partition_df.sortWithinPartitions(*sort_columns)
                if sort_columns
                else single_partition_df
            ),
        )

    def save_reports(
        self, reports: Mapping[str, tuple[DataFrame, Sequence[str]]]
    ) -> None:
        """Write reports concurrently. ``reports`` maps each name to a DataFrame and its sort columns."""
        run_concurrently(
            self.spark,
            (
                partial(self.save_report, name, *report)
                for name, report in reports.items()
            ),
        )

    def save_json(self, name: str, content: Any, metadata: dict | None = None) -> None:
        with self.writing(name, metadata) as path:
            self._files.write_text(
                f"{path}/content.json", json.dumps(content, indent=2, default=str)
            )

    def load_json(self, name: str) -> Any:
        return json.loads(self._files.read_text(f"{self.location(name)}/content.json"))

    def _versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self._files, self.path(name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
