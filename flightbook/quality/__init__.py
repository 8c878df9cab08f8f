"""Data quality: declarative column checks, reconciliations and profiling of known source issues."""
