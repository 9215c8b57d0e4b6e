"""Idempotent batch jobs: each reads stored input and overwrites its own output."""
