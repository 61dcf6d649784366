"""Contract terms and alert thresholds used by the monitoring plans."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

# Contracted rebate per dollar of gross sales, by program tier.
TIER_RATES = {
    1: Decimal("0.05"),
    2: Decimal("0.07"),
    3: Decimal("0.10"),
    4: Decimal("0.12"),
    5: Decimal("0.15"),
}


@dataclass(frozen=True)
class Policy:
    """Contract rates, alert thresholds and parsing options for a monitoring run.

    Thresholds are decimals so that boundary comparisons are deterministic across runs.

    Attributes:
        decline_share: fraction of a shop's monthly baseline below which a month is a decline.
        partial_feed_share: fraction of a feed's baseline line count below which it may be partial.
        fence_factor: interquartile range (IQR) multiplier for the outlier fences.
        min_peers: minimum number of shops required for a peer comparison.
        tier_rates: contracted rate per program tier.
        default_rate: fallback rate for shops whose tier is unknown or has no rate.
        date_formats: Spark date patterns that raw feeds may use besides ISO and ``M/d/yyyy``.
    """

    decline_share: Decimal = Decimal("0.30")
    partial_feed_share: Decimal = Decimal("0.80")
    fence_factor: Decimal = Decimal("1.5")
    min_peers: int = 4
    tier_rates: Mapping[int, Decimal] = field(default_factory=TIER_RATES.copy)
    default_rate: Decimal = TIER_RATES[1]
    date_formats: tuple[str, ...] = ()

    def __post_init__(self):
        shares = (
            self.decline_share,
            self.partial_feed_share,
            self.default_rate,
            *self.tier_rates.values(),
        )
        if not all(0 <= share <= 1 for share in shares):
            raise ValueError(
                f"Shares and rates are fractions from 0 to 1, not percentages: {self}"
            )
        if self.fence_factor < 0 or self.min_peers < 1:
            raise ValueError(
                f"fence_factor must be at least 0, and min_peers at least 1: {self}"
            )

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Parse a policy from a JSON object with any subset of fields, e.g. ``{"tier_rates": {"1": 0.04}}``."""
        settings = json.loads(text, parse_float=Decimal)
        rates = {
            int(tier): rate
            for tier, rate in settings.pop("tier_rates", TIER_RATES).items()
        }
        date_formats = tuple(settings.pop("date_formats", ()))
        return cls(**settings, tier_rates=rates, date_formats=date_formats)


DEFAULT_POLICY = Policy()
