"""Batch jobs from input paths to output paths: reports, loads and merges."""
