"""Pytest fixtures, defined in :mod:`helpers`."""

from helpers import odd, sf001, spark, tiny

__all__ = ["odd", "sf001", "spark", "tiny"]
