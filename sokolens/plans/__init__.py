"""Batch jobs that chain operators and write their results to a warehouse.

Every job is idempotent: it can be rerun, or restarted after an interruption, without losing or duplicating rows.
"""
