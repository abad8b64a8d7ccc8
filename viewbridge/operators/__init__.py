"""Reusable DataFrame operators shared by the jobs in ``viewbridge.plans``."""
