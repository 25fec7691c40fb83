"""Batch jobs: one function per report and the end-to-end run."""
