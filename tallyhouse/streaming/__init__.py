"""Structured Streaming versions of the loads and reports.

Invoices can be backdated and past weeks rerun, so these streams have no watermark and never drop late data.
The resulting unbounded per-invoice state is kept in Parquet tables rather than in the state store. Every
micro-batch is idempotent, so restarting from a checkpoint neither loses nor duplicates rows.
"""
