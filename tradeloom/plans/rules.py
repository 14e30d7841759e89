"""Business rules for filtering and classifying orders."""

from dataclasses import dataclass
from datetime import datetime

from tradeloom.functions.text import PLATFORM_PATTERNS

# Watermark for an initial or full load. Orders last updated at or before it are never read.
START_OF_HISTORY = datetime(2000, 1, 1)

# When the order snapshot was taken and the change feed began. Also the default as-of time for reports.
SNAPSHOT_AT = datetime(2024, 7, 1)


@dataclass(frozen=True)
class ShopRules:
    # Filter settings: statuses of orders that were never placed, the payment provider to include, and the postal code
    # of customers to exclude.
    unplaced_statuses: tuple[str, ...] = ("not placed", "payment pending")
    payment_provider: str = "payu"
    excluded_postal_code: str = "888888"
    platform_patterns: tuple[tuple[str, str], ...] = PLATFORM_PATTERNS
    # Time zone used to derive dispatch and delivery dates.
    zone: str = "UTC"
    # Spark collation used to select the maximum category segment.
    category_collation: str = "UTF8_BINARY"


DEFAULT_RULES = ShopRules()
