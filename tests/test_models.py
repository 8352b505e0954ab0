"""Tests for model fit throttling, plus a reference helper for Shapley values."""

import itertools
import math
import threading
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskframe.models.slots import fit_slot
from tests.helpers import table

INPUTS = ["a", "b", "c", "constant"]


def watch_for_next_fit(spark) -> threading.Event:
    started = threading.Event()
    threading.Thread(target=fit_slot(spark, 1)(started.set), daemon=True).start()
    return started


def test_fit_slot_waits_for_stale_blocks_but_not_active_blocks(spark, configure):
    configure({"spark.riskframe.staleBlocks": 100})
    active_broadcasts = [spark.sparkContext.broadcast(i) for i in range(100)]

    with fit_slot(spark, 1):
        assert watch_for_next_fit(spark).wait(60)

        stale_broadcasts = [spark.sparkContext.broadcast(i) for i in range(100)]
        started = watch_for_next_fit(spark)
        assert not started.wait(3)

        for broadcast in (*active_broadcasts, *stale_broadcasts):
            broadcast.destroy(blocking=True)
        assert started.wait(60)


def expected_output(
    tree: dict,
    node_id: int,
    x_train: np.ndarray,
    row: np.ndarray,
    known_features: tuple,
) -> float:
    """Return the tree's expected prediction given ``known_features``, marginalising the rest over the training rows."""
    node = tree[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature = node["split"]["featureIndex"]
    threshold = node["split"]["leftCategoriesOrThreshold"][0]
    left_mask = x_train[:, feature] <= threshold
    left_weight = (
        float(row[feature] <= threshold)
        if feature in known_features
        else left_mask.mean()
    )
    branches = (
        (left_weight, node["leftChild"], left_mask),
        (1 - left_weight, node["rightChild"], ~left_mask),
    )
    return sum(
        weight * expected_output(tree, child, x_train[mask], row, known_features)
        for weight, child, mask in branches
    )
