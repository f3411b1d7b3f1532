"""Bar frequencies supported for storage and trading."""

from enum import Enum


class Frequency(Enum):
    """Bar interval. ``Frequency(text)`` raises ``ValueError`` for an unsupported value."""

    DAILY = "daily"
    MONTHLY = "monthly"

    @property
    def periods_per_year(self) -> int:
        """The annualization factor for per-period metrics."""
        return 252 if self is Frequency.DAILY else 12


FREQUENCY_NAMES = [frequency.value for frequency in Frequency]
