"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import re
import zipfile
from collections import defaultdict
from operator import itemgetter
from xml.etree import ElementTree

from tests.support import FILES_URL, read_rows

WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
FALLBACK_TAG = "{http://schemas.openxmlformats.org/markup-compatibility/2006}Fallback"


def parse_page_records(body):
    """Return the records in a response body, or None if it is invalid."""
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return None
    return (
        page["value"]
        if isinstance(page, dict) and isinstance(page.get("value"), list)
        else None
    )


def read_docx(content):
    """Parse a DOCX file's full XML tree and return its status, text and non-empty text box count."""
    try:
        root = ElementTree.fromstring(
            zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml")
        )
    except Exception:
        return "corrupt", None, None
    text_boxes = []

    def extract_text(node, parent_tag):
        if node.tag == FALLBACK_TAG:
            return ""
        inner_text = "".join(extract_text(child, node.tag) for child in node)
        if node.tag == f"{WORD_NAMESPACE}txbxContent":
            text_boxes.append(inner_text)
            return ""
        suffixes = {
            f"{WORD_NAMESPACE}t": node.text or "",
            f"{WORD_NAMESPACE}br": "\v",
            f"{WORD_NAMESPACE}p": "\r",
            f"{WORD_NAMESPACE}tc": "\a",
        }
        return inner_text + (
            "\t"
            if (parent_tag, node.tag) == (f"{WORD_NAMESPACE}r", f"{WORD_NAMESPACE}tab")
            else suffixes.get(node.tag, "")
        )

    body = extract_text(root, None)
    non_empty_boxes = [box for box in text_boxes if box.split()]
    text = body + " " + "\n".join(non_empty_boxes) if non_empty_boxes else body
    return ("ok", text, len(non_empty_boxes)) if text.split() else ("blank", None, None)


def classify_file_response(response):
    """Return the status and extracted text for a file server response, which may be None."""
    if response is None or response["http_status"] is None:
        return "error", None
    if response["http_status"] != 200:
        return "http_error", None
    if response["url"].rpartition(".")[2].lower() != "docx":
        return "no_decoder", None
    return read_docx(response["content"])[:2]


class ReferenceIngest:
    """Record-at-a-time reference implementation of the ingest. State persists across calls to :meth:`run`."""

    def __init__(self, data_dir):
        self.feeds = {
            row["source"]
            for row in read_rows(data_dir, "feeds")
            if row["feed_type"] == "document"
        }
        self.responses = sorted(
            read_rows(data_dir, "feed_responses"), key=lambda row: row["response_id"]
        )
        file_responses = sorted(
            read_rows(data_dir, "file_responses"),
            key=lambda row: (row["fetched_at"], row["fetch_id"]),
        )
        self.answers = {row["url"]: row for row in file_responses}
        self.files = {
            (row["source"], row["file_name"]): row["content"]
            for row in read_rows(data_dir, "text_files")
        }
        self.quarantine = {row["doc_name"] for row in read_rows(data_dir, "quarantine")}
        self.log = []
        self.logged_records = []

    def run(self):
        downloaded = {(source, name.replace(".txt", "")) for source, name in self.files}
        quarantined = set(self.quarantine)
        attempted = set()
        outcomes = []
        for row in self.responses:
            source = row["source"]
            for pos, record in enumerate(
                parse_page_records(row["body"]) or [] if source in self.feeds else []
            ):
                path, n_words = record.get("FilePath"), None
                name = None if path is None else path.rpartition("/")[2]
                skip_reasons = {
                    "no_path": path is None,
                    "already_downloaded": (source, name) in downloaded,
                    "unsupported_format": (path or "").rpartition(".")[2]
                    not in ("doc", "DOC", "docx", "DOCX"),
                    "corrupted": name in quarantined,
                    "repeat": (source, name) in attempted,
                }
                outcome = next(
                    (reason for reason, applies in skip_reasons.items() if applies),
                    None,
                )
                if outcome is None:
                    attempted.add((source, name))
                    outcome, n_words = self._download(source, name, path)
                    self.log.append(
                        (source, name, row["response_id"], path, outcome, n_words)
                    )
                    self.logged_records.append(record)
                outcomes.append(
                    (row["response_id"], pos, source, name, outcome, n_words)
                )
        return outcomes

    def _download(self, source, name, path):
        status, text = classify_file_response(self.answers.get(path))
        if status == "ok":
            self.files[source, f"{name}.txt"] = text.encode()
        elif status == "corrupt":
            self.quarantine.add(name)
        return status, text and len(text.split())


def follow_pagination(responses, skip_token=None):
    """Follow one range's next links from ``skip_token``. Return the visited pages, stop reason and final token."""
    sorted_responses = sorted(
        responses, key=lambda row: (row["received_at"], row["response_id"])
    )
    pages = {
        row["skip_token"]: row
        for row in sorted_responses
        if parse_page_records(row["body"]) is not None
    }
    visited = {}
    while skip_token in pages and skip_token not in visited:
        visited[skip_token] = pages[skip_token]
        _, has_next, skip_token = (
            json.loads(pages[skip_token]["body"]).get("odata.nextLink") or ""
        ).partition("skiptoken=")
        if not has_next:
            return list(visited.values()), "complete", None
    has_response = any(row["skip_token"] == skip_token for row in sorted_responses)
    return (
        list(visited.values()),
        "loop" if skip_token in visited else "stalled" if has_response else "missing",
        skip_token,
    )


def build_manifest_rows(rows_by_page):
    """Yield each row that has a file path, adding its ``doc_name`` and its page's ``term``."""
    for rows in rows_by_page.values():
        rows = [
            row
            for row in sorted(rows, key=lambda row: row["pos"])
            if row["file_path"] is not None
        ]
        segments = [
            row["file_path"].partition(FILES_URL)[2].partition("/")[0] for row in rows
        ]
        terms = [
            int(segment)
            for segment in segments
            if re.fullmatch("[+-]?[0-9]+", segment) and -(2**31) <= int(segment) < 50
        ]
        yield from (
            row
            | {"doc_name": row["file_path"].rpartition("/")[2], "term": [*terms, -1][0]}
            for row in rows
        )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def count_words(content):
    try:
        return len(content.decode().split())
    except UnicodeDecodeError:
        return 0


def ledger_rows(data_dir, ledger):
    """Yield ``(file, row dict)`` for each well-formed CSV row in a ledger's files, omitting empty values."""
    for file in read_rows(data_dir, "ledger_files"):
        csv_rows = [
            cells
            for cells in csv.reader(io.StringIO(file["content"], newline=""))
            if cells
        ]
        for cells in csv_rows[1:]:
            if file["ledger"] == ledger and len(cells) == len(csv_rows[0]):
                yield file, {
                    name: cell for name, cell in zip(csv_rows[0], cells) if cell
                }
