"""Compositions of operators: per-batch profiling, saved recipes with their
audit, before/after reports, the full profile bundle and the service run."""
