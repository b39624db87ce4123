"""Profiling for any table: schema, nulls, cardinality, frequent values and distributions."""
