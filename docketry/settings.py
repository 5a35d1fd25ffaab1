"""Configuration for a publisher's feeds and file server."""

from dataclasses import dataclass

UNKNOWN_TERM = -1
TEXT_SUFFIX = ".txt"


@dataclass(frozen=True)
class Rules:
    """Publisher-specific job settings.

    Attributes:
        service_url: Base URL of the feed service, with a trailing slash.
        path_prefix: Prefix that precedes the parliamentary term in a document's path.
        term_bound: Exclusive upper bound for terms. Path segments at or above it are years or IDs.
        word_extensions: File extensions to download (case-sensitive).
        page_size: Number of records on a full feed page.
    """

    service_url: str = "https://feed.example.org/svc/"
    path_prefix: str = "https://files.example.org//"
    term_bound: int = 50
    word_extensions: tuple[str, ...] = ("doc", "DOC", "docx", "DOCX")
    page_size: int = 100


DEFAULT_RULES = Rules()
