"""Hourly market panels for perpetual futures, on Spark."""

from hourgrid.grid import Grid
from hourgrid.plans.analysis import analyse_slice
from hourgrid.plans.build import build_from_archives, build_from_tables
from hourgrid.plans.update import update_dataset
from hourgrid.session import get_session
from hourgrid.sources.market_data import MarketData
from hourgrid.storage.snapshots import load_metadata, load_panel

__all__ = [
    "Grid",
    "MarketData",
    "analyse_slice",
    "build_from_archives",
    "build_from_tables",
    "get_session",
    "load_metadata",
    "load_panel",
    "update_dataset",
]
