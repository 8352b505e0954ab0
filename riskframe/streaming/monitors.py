"""Streaming jobs that maintain monitoring tables for production scores and booked payments.

Each job keeps its aggregates in Spark's streaming state, and writes only the rows that a micro-batch changed.
Results are independent of arrival order and batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import APPLICANT_ID, LOAN_ID, MODEL_NAME
from riskframe.functions.dates import utc_date
from riskframe.operators import psi
from riskframe.operators.copies import deduplicate_by_key
from riskframe.operators.joins import fits_broadcast
from riskframe.operators.scores import filter_valid_scores
from riskframe.operators.vintage import (
    add_vintage_sums,
    loan_behaviour,
    vintage_sums,
    vintage_volumes,
)
from riskframe.runtime import materialize
from riskframe.sources.store import Store, empty_table
from riskframe.sources.tables import read_table
from riskframe.sources.upserts import KeyedTable
from riskframe.streaming.runner import run_stream, read_table_stream


def _read_score_events(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the production scoring events that have a valid score, deduplicated by event ID."""
    events = read_table_stream(spark, data_dir, "score_log", files_per_batch).drop(
        "logged_at"
    )
    return deduplicate_by_key(filter_valid_scores(events), ["event_id"])


def _get_or_create_baseline(store: Store, data_dir: str) -> DataFrame:
    """Load or create the baseline bins for every model with training scores.

    Stored bins are never recomputed, because the counts in the streaming state depend on them.
    """
    scores = filter_valid_scores(
        read_table(store.spark, data_dir, "train_scores")
    ).selectExpr(MODEL_NAME, "score as value")
    if store.latest("baseline") is None:
        return store.save("baseline", psi.baseline_bins(scores, [MODEL_NAME]))
    baseline = store.load("baseline")
    new_scores = scores.join(baseline, MODEL_NAME, "left_anti")
    return (
        baseline
        if new_scores.isEmpty()
        else store.save(
            "baseline", baseline.union(psi.baseline_bins(new_scores, [MODEL_NAME]))
        )
    )


def stream_score_psi_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each model's daily score PSI against its training scores, updating past days for late events.

    On startup, baseline bins are added for models that now have training scores. A day's PSI is null if any of its
    events were counted before the model had bins.
    """
    store = Store(spark, output)
    group_keys = [MODEL_NAME, "score_day"]
    baseline = _get_or_create_baseline(store, data_dir)
    baseline = F.broadcast(baseline) if fits_broadcast(baseline) else baseline
    counts = (
        _read_score_events(spark, data_dir, files_per_batch)
        .join(baseline, MODEL_NAME, "left")
        .withColumns(
            {
                "score_day": utc_date(F.col("scored_at")),
                "bin_no": psi.bin_number("score"),
            }
        )
        .groupBy(group_keys)
        .agg(
            F.avg("score").alias("mean_score"),
            F.every(F.isnotnull("edges")).alias("binned"),
            *psi.bin_counts(),
        )
    )

    def compute_psi(counts_df: DataFrame) -> DataFrame:
        psi_df = psi.with_psi(counts_df.join(baseline, MODEL_NAME, "left")).withColumn(
            "psi", F.expr("if(binned, psi, null)")
        )
        return psi_df.select(
            *group_keys,
            F.col("n_values").alias("n_scores"),
            "mean_score",
            "psi",
            psi.drift_level(),
        )

    psi_table = KeyedTable(
        store,
        "daily_psi",
        group_keys,
        compute_psi(empty_table(spark, counts.schema)).schema,
    )
    run_stream(
        counts,
        "update",
        store,
        lambda batch_df, _: psi_table.upsert(compute_psi(batch_df)),
        every_seconds,
    )
    return psi_table.read()


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest score for each customer and model. A late event never overwrites a newer one."""
    store = Store(spark, output)
    group_keys = [APPLICANT_ID, MODEL_NAME]
    latest_scores = (
        _read_score_events(spark, data_dir, files_per_batch)
        .groupBy(group_keys)
        .agg(
            F.max(F.struct("scored_at", "event_id", "score")).alias("event"),
            F.count("*").alias("n_events"),
        )
        .select(
            *group_keys, "event.event_id", "event.score", "event.scored_at", "n_events"
        )
    )
    scores_table = KeyedTable(store, "current_scores", group_keys, latest_scores.schema)
    run_stream(
        latest_scores,
        "update",
        store,
        lambda batch_df, _: scores_table.upsert(batch_df),
        every_seconds,
    )
    return scores_table.read()


def stream_vintage_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update vintage volumes and payment behaviour as payments are booked.

    A late-arriving payment can move its loan to an earlier vintage, so the stream maintains both per-loan rows and
    per-vintage sums. Each batch subtracts the changed loans' previous rows from the sums and adds their new rows.
    """
    store = Store(spark, output)
    behaviour = loan_behaviour(
        read_table_stream(spark, data_dir, "installments_payments", files_per_batch)
    )
    loans = KeyedTable(store, "loans", [LOAN_ID], behaviour.schema)
    sums = KeyedTable(
        store,
        "vintage_sums",
        ["vintage_month"],
        vintage_sums(empty_table(spark, loans.schema)).schema,
    )
    vintages = KeyedTable(
        store, "vintages", ["vintage_month"], vintage_volumes(sums.read()).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        # Update the sums once per batch, before the upsert, while the loans table still has the previous rows.
        if sums.note().get("batch_id") != batch_id:
            new_sums = add_vintage_sums(
                sums.read(),
                vintage_sums(loans.rows_of(batch_df), -1),
                vintage_sums(batch_df),
            )
            sums.replace(new_sums, batch_id=batch_id)
        loans.upsert(batch_df)
        vintages.replace(vintage_volumes(sums.read()))

    run_stream(behaviour, "update", store, process_batch, every_seconds)
    return vintages.read()
