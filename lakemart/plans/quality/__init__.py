"""Data-quality jobs: input completeness, key uniqueness and reconciliation between pipelines."""
