"""Access to the tables in a warehouse folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from factorloom.frequency import Frequency
from factorloom.operators.prices import clean_prices, stack_prices
from factorloom.operators.universe import universe_changes, build_universe
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import BARS, UNIVERSE
from factorloom.sources.tables import Partitioning, Table, read_or_build

_PARTITION_UNIT = {Frequency.DAILY: "month", Frequency.MONTHLY: "year"}


@dataclass(frozen=True)
class Warehouse:
    """A folder with the universe, a core table of bars per frequency, and cleaned prices."""

    folder: Folder

    def core_table(self, frequency: Frequency | str) -> Table:
        """Return a frequency's core table, partitioned by date so loads touch recent partitions."""
        frequency = Frequency(frequency)
        partitioning = Partitioning("date", _PARTITION_UNIT[frequency])
        return Table(self.folder / f"{frequency.value}_bars", BARS, partitioning)

    def bars(
        self,
        frequency: Frequency | str,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the stored bars for a frequency from ``start`` to ``end``, inclusive."""
        return self.core_table(frequency).read(start, end)

    def universe(self, records: DataFrame, as_of: date | None = None) -> DataFrame:
        """Read the universe, building it on first use from the ``as_of`` or latest snapshot."""
        table = self._universe_table()
        if not table.exists():
            table.create(build_universe(records, as_of))
        return table.read()

    def refresh_universe(self, records: DataFrame) -> DataFrame:
        """Rebuild the stored universe from the latest snapshot and return the changes."""
        table = self._universe_table()
        table.create()
        previous = table.read()
        table.overwrite(build_universe(records))
        return universe_changes(previous, table.read())

    def stacked_prices(self, wide_prices: DataFrame) -> DataFrame:
        """Read the second vendor's prices in long format, building the table on first use."""
        return read_or_build(
            self.folder / "stacked_prices", lambda: stack_prices(wide_prices)
        )

    def clean_prices(
        self, long_prices: DataFrame, frequency: Frequency | str
    ) -> DataFrame:
        """Read the second vendor's return panel for a frequency, building it on first use."""
        folder = self.folder / f"clean_{Frequency(frequency).value}_prices"
        return read_or_build(folder, lambda: clean_prices(long_prices, frequency))

    def _universe_table(self) -> Table:
        return Table(self.folder / "universe", UNIVERSE)
