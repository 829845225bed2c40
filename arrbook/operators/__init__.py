"""Analyses implemented as DataFrame transformations. Monetary amounts remain exact decimals in this package."""
