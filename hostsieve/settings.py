"""Service limits and the publisher metadata included in the output."""

from dataclasses import dataclass

# Maximum number of distinct lists in one selection.
MAX_LISTS = 20
# Number of invalid lines quoted in an alert.
SAMPLE_LINES = 5
# Total timeout for one download, including redirects.
DOWNLOAD_TIMEOUT_SECONDS = 120
# HTTP redirect status codes, and the maximum number of redirects to follow.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 50
# Redirect status codes indicating that the URL has moved permanently.
PERMANENT_REDIRECT_STATUSES = (301, 308)


@dataclass(frozen=True)
class Publisher:
    """Publisher metadata written to the header of each ruleset."""

    author: str = "Example Operator"
    copyright: str = "List data stays under its upstream licenses."
    source: str = "https://code.denyhub.example/rules"
