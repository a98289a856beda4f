"""The user dimension: loading, history integrity and point-in-time queries."""
