"""Batch jobs: each reads an input directory, validates its results and publishes them to an output directory."""
