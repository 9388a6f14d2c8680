"""Tier thresholds for the enrichment step.

The defaults are the business rules of the sales job: a line of 10 or more
units is ``Large`` and of 5 or more ``Medium``; a unit price of 500 or more is
``Premium`` and of 100 or more ``Standard``.  Thresholds are inclusive, and a
null, zero or negative value falls to the lowest tier.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TierConfig:
    """Thresholds and labels of the two tier ladders."""

    medium: int | float = 5
    large: int | float = 10
    standard: int | float = 100
    premium: int | float = 500
    # Tier labels, lowest tier last.
    size_labels: tuple[str, str, str] = ("Large", "Medium", "Small")
    price_labels: tuple[str, str, str] = ("Premium", "Standard", "Budget")


DEFAULT_TIERS = TierConfig()
