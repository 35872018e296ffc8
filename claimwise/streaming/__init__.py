"""Structured Streaming jobs."""

from claimwise.streaming.claims_upsert import (
    compact_claims_table,
    read_claims_table,
    run_claims_upsert,
    start_claims_upsert,
)

__all__ = ["compact_claims_table", "read_claims_table", "run_claims_upsert", "start_claims_upsert"]
