"""Storage layer: versioned Parquet tables, dated panel snapshots, CSV exports and scratch space.

Every write goes to a new folder and is published atomically through a small commit record, so readers never see partial
writes and a lost executor or aborted job cannot corrupt existing data. Stored results are never deleted.
"""
