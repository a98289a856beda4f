"""Warehouse-wide jobs: the nightly run and the key constraint audits."""
