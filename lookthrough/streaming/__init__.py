"""Structured Streaming jobs for the change feed and CSV deliveries.

Filings can arrive more than a year late and must still be processed, so no job sets a watermark.
"""
