"""DuckDB reference SQL for the output of :mod:`riskframe.streaming.deliveries` after all files are processed."""

from riskframe.plans.ingestion_sql import parsed_feed
from riskframe.sources.schemas import INSTALLMENTS_PAYMENTS

STREAM_INGEST_PAYMENTS = f"""
select * exclude (written_at, n_null) from {parsed_feed("payments", INSTALLMENTS_PAYMENTS)}
"""
