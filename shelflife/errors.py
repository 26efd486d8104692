"""Exceptions raised by retention jobs."""


class RetentionError(Exception):
    """Base class for errors that abort a job before it publishes its current step."""


class InputError(RetentionError):
    """A table, report or setting is missing or malformed."""


class VerificationError(RetentionError):
    """Written data failed a safety check."""


class LimitExceeded(RetentionError):
    """A purge would delete a larger fraction of a table than the policy allows."""


class BackupRequired(RetentionError):
    """The policy requires a verified backup of the tables to be purged, but none exists."""


class DryRunRequired(RetentionError):
    """The policy requires a dry run with the same tables and cutoffs, but none exists."""


class ConcurrentChange(RetentionError):
    """Another job published to the same warehouse first."""
