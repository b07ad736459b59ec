"""Exceptions for expected job failures."""


class BankmartError(Exception):
    """A job could not start or finish; the message says what to fix."""


class MissingInputError(BankmartError):
    """An input location does not exist or holds nothing that can be read."""


class ConstraintError(BankmartError):
    """Rows or a stored schema violate the table definition."""
