"""Statistical models on the panel.

Spark handles partitioning and shuffling. NumPy code inside tasks processes one symbol's history or one bounded block
of symbols at a time.
"""
