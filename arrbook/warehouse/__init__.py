"""Warehouse layer: data marts, full and incremental refreshes, exports and published reports."""
