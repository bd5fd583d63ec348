"""Exception types that callers may want to handle separately."""


class RollbookError(Exception):
    """Base class of the errors raised by this library."""


class ConstraintViolation(RollbookError):
    """The data violated a warehouse constraint, so nothing was published."""


class PublishConflict(RollbookError):
    """A concurrent writer published first; the job can be retried against the new release."""


class MissingTable(RollbookError):
    """The release does not contain the requested table."""
