"""Exceptions that abort a job."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing a required column."""


class CheckFailedError(ValueError):
    """Raised when an input validation check, identified by `check_name`, fails."""

    def __init__(self, check_name: str, detail: str) -> None:
        super().__init__(f"check '{check_name}' failed: {detail}")
        self.check_name = check_name
