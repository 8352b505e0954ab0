"""Streaming ingestion of delivered files. Each line is recorded exactly once, even if it is late or redelivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.functions.columns import APPLICANT_ID
from riskframe.operators.sampling import SEED
from riskframe.plans.scoring import saved_scorer
from riskframe.sources.deliveries import (
    LINE_KEY,
    LINEAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    accepted_rows,
    select_feed_lines,
    line_outcomes,
    parse_lines,
    rejected_lines,
)
from riskframe.sources.schemas import APPLICATION_TEST, INSTALLMENTS_PAYMENTS, SCORES
from riskframe.sources.store import Store
from riskframe.streaming.runner import (
    append_batch_idempotent,
    run_stream,
    read_table_stream,
)

LEDGER = StructType([*LINEAGE_SCHEMA, *INSTALLMENTS_PAYMENTS])
LINE_SCORES = StructType(
    [
        *(LINEAGE_SCHEMA[name] for name in LINE_KEY),
        SCORES[APPLICANT_ID],
        SCORES["score"],
    ]
)


def _make_batch_handler(
    store: Store,
    schema: StructType,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that transforms valid rows, appends them to ``table_name`` and quarantines the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(batch_df, schema).persist()
        try:
            append_batch_idempotent(
                store, "quarantine", rejected_lines(parsed_df), batch_id
            )
            append_batch_idempotent(
                store, table_name, transform(accepted_rows(parsed_df)), batch_id
            )
            # A replayed batch may skip both writes, but must still be consumed for its state to be committed.
            parsed_df.count()
        finally:
            parsed_df.unpersist()

    return process_batch


def stream_ingest_payments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Parse payment files as they arrive, appending valid lines to a typed ledger and quarantining the rest.

    Returns the outcome of every line processed so far, with parsed values for the accepted lines.
    """
    store = Store(spark, output)
    lines = select_feed_lines(
        read_table_stream(spark, data_dir, "csv_lines", files_per_batch), "payments"
    )
    handler = _make_batch_handler(
        store, INSTALLMENTS_PAYMENTS, "payments", lambda df: df
    )
    run_stream(lines, "append", store, handler, every_seconds)
    outcomes = line_outcomes(
        store.load_all("payments", LEDGER),
        store.load_all("quarantine", QUARANTINE_SCHEMA),
    )
    return outcomes.select(*LINE_KEY, "outcome", *INSTALLMENTS_PAYMENTS.names)


def stream_score_application_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    seed: int = SEED,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Score new applications with a saved model as their files arrive, and quarantine malformed lines.

    ``model`` is the output directory of a scoring run. If omitted, a model is trained once on the labelled
    applications and saved in ``output``, so that a restarted stream reuses the same model.
    """
    store = Store(spark, output)
    scorer = saved_scorer(store, data_dir, model, seed)
    lines = select_feed_lines(
        read_table_stream(spark, data_dir, "csv_lines", files_per_batch), "application"
    )
    handler = _make_batch_handler(
        store,
        APPLICATION_TEST,
        "scores",
        lambda df: scorer.score(df, [*LINE_KEY, APPLICANT_ID]),
    )
    run_stream(lines, "append", store, handler, every_seconds)
    return store.load_all("scores", LINE_SCORES)
