"""Fitted models: churn, health profiles, forecasts, payment delays, renewal chains and ticket text."""
