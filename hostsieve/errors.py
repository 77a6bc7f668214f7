"""Exceptions that abort a job. Invalid feeds and logged requests are reported as rows instead."""


class HostsieveError(Exception):
    """Base class for all hostsieve exceptions."""


class ConfigError(HostsieveError):
    """A registry or preset file is missing or invalid."""


class ConfigNotFoundError(ConfigError):
    """The file does not exist."""


class EmptyConfigError(ConfigError):
    """The config file is empty (zero bytes)."""


class MalformedConfigError(ConfigError):
    """The config file is not a JSON array of objects."""


class StorageFailed(HostsieveError):
    """A download could not be stored. This is not a source failure, so it must not open an alert."""


class SelectionRejectedError(HostsieveError):
    """A selection cannot be served. The attributes match the fields of a rejected request."""

    def __init__(self, status: int, error: str, detail: str | None = None):
        super().__init__(error if detail is None else f"{error}: {detail}")
        self.status = status
        self.error = error
        self.detail = detail


class ListsNotFoundError(SelectionRejectedError):
    """Some selected lists are not published. `names` holds all of them, in request order."""

    def __init__(self, names: list[str]):
        super().__init__(404, "missing_lists", ",".join(names))
        self.names = names
