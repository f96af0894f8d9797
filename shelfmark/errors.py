"""Exceptions that abort a job. All of them leave the warehouse unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date


class LoadRefused(Exception):
    """A file failed validation and cannot be loaded into the price table.

    ``problems`` counts the violations by reason, and ``sample_keys`` lists a few of the affected keys.
    """

    def __init__(
        self,
        file: str,
        problems: Mapping[str, int],
        sample_keys: Sequence[tuple] = (),
        month: date | None = None,
    ):
        self.file = file
        self.problems = dict(problems)
        self.sample_keys = list(sample_keys)
        self.month = month
        problem_summary = ", ".join(
            f"{reason}: {count}" for reason, count in sorted(self.problems.items())
        )
        examples = f"; for example {self.sample_keys}" if self.sample_keys else ""
        super().__init__(f"{file} was refused ({problem_summary}){examples}")


class UnreadableFile(OSError):
    """A file exists but is not readable as Parquet. Unlike a missing monthly file, it is never skipped."""


class WriteConflict(Exception):
    """A concurrent run committed to the warehouse first, so this run's result is stale."""


class VerificationFailed(Exception):
    """The rows read back before publishing do not match the expected output."""
