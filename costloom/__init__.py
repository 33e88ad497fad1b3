"""Compute encounter costs from payers' negotiated rates with Spark."""

from costloom.rules import BASE, REVISED, Rules

__all__ = ["BASE", "REVISED", "Rules"]
