"""Audit reports: point-in-time snapshots and change history."""
