"""Subscription analytics on Spark: recurring revenue, retention, renewals and account risk."""

from arrbook.book import Book
from arrbook.warehouse.store import Warehouse

__all__ = ["Book", "Warehouse"]
