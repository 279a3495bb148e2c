"""Spark jobs that load, maintain and model the data warehouse for an e-commerce and a real estate business."""

from tallyhouse.functions.dates import Lookback
from tallyhouse.session import build_session
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

__all__ = ["Lake", "Lookback", "Warehouse", "build_session"]
