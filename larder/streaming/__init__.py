"""Structured Streaming jobs: micro-batches merged into warehouse tables with ``foreachBatch``."""

from larder.streaming.jobs import (stream_deliveries_to_fact, stream_documents_to_staging, stream_outbox_to_facts,
                                   stream_settlement)

__all__ = ["stream_deliveries_to_fact", "stream_documents_to_staging", "stream_outbox_to_facts", "stream_settlement"]
