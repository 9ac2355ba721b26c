"""Resumable multi-step jobs: end-to-end pipelines and incremental table maintenance."""
