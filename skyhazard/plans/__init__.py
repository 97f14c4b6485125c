"""Runnable jobs: batch pipelines that read tables, write results, and named queries."""
