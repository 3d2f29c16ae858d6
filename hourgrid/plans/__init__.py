"""Batch jobs that read raw market data or a published directory and write their results atomically."""
