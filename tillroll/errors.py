"""Exceptions caused by input problems rather than cluster failures."""


class BadInputError(ValueError):
    """Raised when a job rejects an input line or table schema."""


class UnfinishedErasureError(RuntimeError):
    """Raised when ids erased from the tables may remain in ``folders`` left by earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["to finish the erasure, remove these folders:", *folders])
        )
        self.folders = folders
