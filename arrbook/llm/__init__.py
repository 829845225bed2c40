"""Operators that turn raw pages and documents into training data for language models.

This subpackage is self-contained: it uses a few of the library's general helpers, and nothing else imports it.
"""
