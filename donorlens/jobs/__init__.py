"""Batch jobs that persist their output. Each is idempotent and safe to rerun after an interruption at any point."""
