"""Data quality jobs: constraint checks, write-audit-publish and cross-system reconciliation."""
