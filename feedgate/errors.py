"""Exceptions that callers of a load are expected to handle."""


class FeedgateError(Exception):
    """Base class for errors raised by this package."""


class InvalidLoad(FeedgateError, ValueError):
    """The load configuration is invalid; nothing was written."""


class TargetExists(FeedgateError):
    """The target already exists and the load is not allowed to overwrite it; nothing was written."""


class IncompleteWrite(FeedgateError):
    """The rows in the target do not match the rows sent to it."""


class NoEarlierVersion(FeedgateError):
    """The requested rollback is not possible; the target is unchanged."""


class DestinationsFailed(FeedgateError):
    """Writes to some destinations failed; the rest succeeded. ``errors`` is keyed by destination number."""

    def __init__(self, errors: dict[int, Exception]):
        super().__init__(f"Destinations not written: {', '.join(map(str, errors))}")
        self.errors = errors


class MalformedSource(FeedgateError):
    """The source contains malformed records; the existing target is unchanged.

    ``problems`` lists each error type with its record count and an example file.
    """

    def __init__(self, n_records: int, problems: list[tuple[str, int, str]]):
        details = "; ".join(
            f"{problem} ({count}, as in {file})" for problem, count, file in problems
        )
        super().__init__(f"malformed records: {n_records}: {details}")
        self.n_records = n_records
        self.problems = problems


class LoadStopped(FeedgateError):
    """A validation rule stopped the load; the existing target is unchanged.

    ``verdict`` holds the failed rule and the row counts.
    """

    def __init__(self, verdict):
        super().__init__(verdict.describe())
        self.verdict = verdict
