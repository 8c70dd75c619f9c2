"""Batch jobs that run operators against a warehouse, with audit logging and safe reruns."""
