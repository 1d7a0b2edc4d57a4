"""Batch jobs that read caller-specified inputs, write their output and report the results."""
