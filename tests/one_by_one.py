"""The loads as plain loops over files, days and rows: slow and obvious, to hold the set-based plans against."""

import math
from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from shelfmark.schema import DEFAULT_START

INVALID = "invalid"


class RejectedError(Exception):
    pass


def cents(price):
    if price is None:
        return None
    if not math.isfinite(price) or abs(price) > 1e9:
        return INVALID
    rounded = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else INVALID


class ReferenceWarehouse:
    """Both tables as dictionaries. Each load returns whether it was accepted, and leaves no trace if not."""

    def __init__(self, prices=(), log=()):
        self.prices = {row[:3]: row[3] for row in prices}
        self.log = {row[0]: row[1:] for row in log}

    @property
    def mark(self):
        return max(self.log, default=DEFAULT_START)

    def price_rows(self):
        return Counter((*key, price) for key, price in self.prices.items())

    def log_rows(self):
        return Counter((day, *entry) for day, entry in self.log.items())

    def backfill(self, files, now):
        def run():
            for month in sorted(
                month for month in files if DEFAULT_START <= month <= now.date()
            ):
                inserted = self._insert(files[month])
                for day in {row[0] for row in files[month]}:
                    self._log(day, now, month, len(inserted))

        return self._all_or_nothing(run)

    def catch_up(self, files, now):
        def run():
            day = self.mark
            while day <= now.date():
                month = day.replace(day=1)
                if inserted := self._insert(
                    [row for row in files.get(month, []) if row[0] == day]
                ):
                    self._log(day, now, month, len(inserted))
                day += timedelta(days=1)

        return self._all_or_nothing(run)

    def load_version(self, fetched_at, month, rows):
        def run():
            for day, count in Counter(key[0] for key in self._insert(rows)).items():
                self._log(day, fetched_at, month, count)

        return self._all_or_nothing(run)

    def _all_or_nothing(self, run):
        before = dict(self.prices), dict(self.log)
        try:
            run()
        except RejectedError:
            self.prices, self.log = before
            return False
        return True

    def _insert(self, rows):
        inserted = {}
        for day, *codes, raw_price in rows:
            key = (day, *(None if code is None else str(code) for code in codes))
            price = cents(raw_price)
            if key not in self.prices and (
                None in key
                or price == INVALID
                or inserted.setdefault(key, price) != price
            ):
                raise RejectedError
        self.prices.update(inserted)
        return inserted

    def _log(self, day, now, month, count):
        file_url = (
            self.log[day][1] if day in self.log else f"feed_{month:%Y-%m}.parquet"
        )
        self.log[day] = (now, file_url, count)
