"""Batch jobs that read input data, run computations and write the results."""
