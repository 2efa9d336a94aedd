"""Utilities for scalable query plans: checkpointing and skew-tolerant joins and windows."""
