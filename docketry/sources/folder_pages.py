"""Paginated, parallel listing of large remote folders.

Object stores list keys in sorted order from any start key, so a listing can be split into key ranges.
Each task reads a bounded number of pages from its range, then splits the remainder into new ranges
based on the last key it saw. No prior knowledge of the key distribution is required.
"""

import os.path
import string
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import urlsplit

PAGES_PER_KEY_RANGE = 100

_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)


class ListingEntry(NamedTuple):
    """A file, or a folder if its ``name`` ends in a slash."""

    name: str
    n_bytes: int | None = None
    modified_at: datetime | None = None


class KeyRange(NamedTuple):
    """A range of keys from ``after`` (exclusive) to ``until`` (inclusive, or unbounded if None)."""

    after: str = ""
    until: str | None = None


# A lister takes a folder URI and a start key, and yields pages of the entries after that key in code-point order.
Lister = Callable[[str, str], Iterator[list[ListingEntry]]]


class S3Lister:
    """Lists S3 or an S3-compatible store in pages of up to 1,000 entries."""

    @cached_property
    def client(self):
        """The ``boto3`` client, created lazily so that the package is only required for S3 listings."""
        import boto3

        return boto3.client("s3")

    def __call__(self, folder: str, start_after: str) -> Iterator[list[ListingEntry]]:
        bucket, _, prefix = f"{folder.rstrip('/')}/".partition("://")[2].partition("/")
        paginator = self.client.get_paginator("list_objects_v2")
        for page in paginator.paginate(
            Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=prefix + start_after
        ):
            files = [
                ListingEntry(item["Key"], item["Size"], item["LastModified"])
                for item in page.get("Contents", [])
            ]
            folders = [
                ListingEntry(item["Prefix"]) for item in page.get("CommonPrefixes", [])
            ]
            yield [
                entry._replace(name=entry.name.removeprefix(prefix))
                for entry in sorted(files + folders)
            ]


# Listers by URI scheme. Any store that supports listing from a start key can be registered here.
LISTERS: dict[str, Lister] = dict.fromkeys(("s3", "s3a"), S3Lister())


def get_lister(uri: str) -> Lister | None:
    """Return the lister registered for the URI's scheme, if any."""
    return LISTERS.get(urlsplit(uri).scheme)


def list_key_range(
    lister: Lister,
    folder: str,
    key_range: KeyRange,
    max_pages: int = PAGES_PER_KEY_RANGE,
) -> Iterator[ListingEntry | KeyRange]:
    """Yield the entries from the first ``max_pages`` pages of a key range, then subranges covering the rest."""
    first_key = None
    for page_no, page in enumerate(lister(folder, key_range.after), 1):
        for entry in page:
            if key_range.until is not None and entry.name > key_range.until:
                return
            if entry.name > key_range.after:
                first_key, last_key = first_key or entry.name, entry.name
                yield entry
        if first_key and page_no >= max_pages:
            split_keys = [
                key
                for key in _generate_split_keys(first_key, last_key)
                if key_range.until is None or key < key_range.until
            ]
            yield from map(
                KeyRange, [last_key, *split_keys], [*split_keys, key_range.until]
            )
            return


def _generate_split_keys(first_key: str, last_key: str) -> Iterator[str]:
    """Yield ascending split keys that share progressively shorter prefixes with ``last_key``.

    The resulting ranges start at about the size of the range just listed and grow from there.
    """
    for pos in reversed(
        range(min(len(os.path.commonprefix([first_key, last_key])) + 1, len(last_key)))
    ):
        alphabet = next((chars for chars in _ALPHABETS if last_key[pos] in chars), "")
        yield from (last_key[:pos] + char for char in alphabet if char > last_key[pos])
