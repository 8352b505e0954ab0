"""A single default-risk model that is saved and loaded together with its feature preprocessing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.models.learners import Booster, Fitted, TrainingSet, with_vector
from riskframe.models.preparation import Preparation
from riskframe.operators.sampling import SEED
from riskframe.runtime import run_concurrently
from riskframe.sources.store import Store

ARTIFACT_NAME = "scorer"


@dataclass(frozen=True)
class Scorer:
    preparation: Preparation
    classifier: Fitted

    @classmethod
    def fit(
        cls, train: DataFrame, learner: Booster = Booster(max_depth=4), seed: int = SEED
    ) -> Scorer:
        preparation = Preparation.fit(train)
        return cls(
            preparation,
            TrainingSet(preparation.apply(train), preparation.features, seed).fit(
                learner
            ),
        )

    def score(self, applications: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        """Return ``passthrough_cols`` and a ``score`` computed independently for each row."""
        inputs = with_vector(
            self.preparation.apply(applications), self.preparation.features
        )
        return self.classifier.score(inputs, "score").select(*passthrough_cols, "score")

    def save(self, store: Store) -> None:
        """Write all artifacts as one version, so that readers never mix artifacts from different models."""
        preparation = self.preparation
        metadata = {
            "features": preparation.features,
            "medians": preparation.medians,
            "classifier": self.classifier.describe(),
        }
        with store.writing(ARTIFACT_NAME, metadata) as path:
            write_tasks = [
                lambda: preparation.codes.write.parquet(f"{path}/codes"),
                lambda: self.classifier.save(f"{path}/classifier"),
            ]
            run_concurrently(store.spark, write_tasks)

    @classmethod
    def load(cls, store: Store) -> Scorer:
        version = store.latest(ARTIFACT_NAME)
        if version is None:
            raise FileNotFoundError(f"{store.root} holds no saved model")
        path, metadata = version
        preparation = Preparation(
            metadata["features"],
            metadata["medians"],
            store.spark.read.parquet(f"{path}/codes"),
        )
        return cls(
            preparation, Fitted.load(f"{path}/classifier", metadata["classifier"])
        )
