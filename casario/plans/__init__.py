"""Logical plans shared across jobs. They support both batch and streaming DataFrames."""
