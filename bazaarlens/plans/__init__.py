"""Whole analyses: the job functions, the named-analysis registry and the report."""
