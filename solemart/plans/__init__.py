"""Schedulable jobs: initialize, ingest, load, build, and pipelines that combine them."""
