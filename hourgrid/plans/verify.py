"""Verify that a rebuild reproduces a published snapshot."""

import logging

from pyspark.sql import DataFrame

from hourgrid.operators.panel import build_panel
from hourgrid.operators.panel_checks import compare_fingerprints, compute_fingerprints
from hourgrid.operators.universe import limit_symbols
from hourgrid.plans.build import panel_input
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.snapshots import Snapshot

log = logging.getLogger(__name__)


def get_or_create_fingerprints(snapshot: Snapshot) -> DataFrame:
    """Return a snapshot's stored fingerprints, computing them from its files on first access."""
    table = snapshot.companion("fingerprints")
    return (
        table.read()
        if table.exists()
        else table.replace(compute_fingerprints(snapshot.read()))
    )


def verify_snapshot(snapshot: Snapshot, source: MarketData) -> DataFrame:
    """Rebuild the panel without writing it, then store and return the symbol-months that differ from the snapshot."""
    source, config = source.current(), snapshot.recipe
    with panel_input(source, snapshot.root, config.from_archives) as read:
        rebuilt = compute_fingerprints(
            build_panel(
                read(),
                limit_symbols(source.universe(), config.max_symbols),
                config.grid,
            )
        )
        differences = compare_fingerprints(
            get_or_create_fingerprints(snapshot), rebuilt
        )
        differences = snapshot.companion("differences").replace(differences)
    if count := differences.count():
        log.warning(
            "A rebuild differs from %s in %d symbol-months", snapshot.folder, count
        )
    else:
        log.info("A rebuild reproduces %s", snapshot.folder)
    return differences
