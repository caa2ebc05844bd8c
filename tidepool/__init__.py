"""Spark jobs for everyday warehouse data work: loads, incremental pipelines, history, marts, metrics,
governance, layout and subscriber analytics."""
