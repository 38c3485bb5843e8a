"""Data quality checks, quality gate enforcement and diagnostic audits."""
