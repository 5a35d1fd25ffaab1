"""Decoders that extract the body and text boxes from the bytes of a Word file."""

import io
import struct
import subprocess
import zipfile
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from xml.parsers import expat

from docketry.functions.text import SIGNATURES

Decoder = Callable[[bytes], tuple[str, list[str]]]

# Word XML namespaces (transitional and strict), mapped to their conventional prefixes.
_NAMESPACE_PREFIXES = {
    "http://schemas.openxmlformats.org/wordprocessingml/2006/main": "w",
    "http://purl.oclc.org/ooxml/wordprocessingml/main": "w",
    "http://schemas.openxmlformats.org/markup-compatibility/2006": "mc",
}
_END_MARKS = {"w:p": "\r", "w:tc": "\x07"}

# Exceptions that the ZIP and XML readers raise on malformed input.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    expat.ExpatError,
    zlib.error,
    struct.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class CorruptDocument(Exception):
    """The file is permanently unreadable, so it is quarantined by name."""


class UnsupportedDocument(Exception):
    """The file requires a different decoder, so its bytes are retained for reprocessing."""


class _DocumentTextParser:
    """Streaming XML handler that collects a document's text without building a tree."""

    def __init__(self) -> None:
        self.body: list[str] = []
        self.boxes: list[list[str]] = []
        self._targets = [self.body]
        self._tags = [""]
        self._fallback_depth = 0

    def start(self, name: str, attributes: dict) -> None:
        namespace, _, local_name = name.rpartition(" ")
        tag = f"{_NAMESPACE_PREFIXES.get(namespace)}:{local_name}"
        if self._fallback_depth or tag == "mc:Fallback":
            self._fallback_depth += 1
            return
        if tag == "w:txbxContent":
            self.boxes.append([])
            self._targets.append(self.boxes[-1])
        elif tag == "w:br":
            self._targets[-1].append("\x0b")
        elif tag == "w:tab" and self._tags[-1] == "w:r":
            self._targets[-1].append("\t")
        self._tags.append(tag)

    def characters(self, data: str) -> None:
        if self._tags[-1] == "w:t" and not self._fallback_depth:
            self._targets[-1].append(data)

    def end(self, name: str) -> None:
        if self._fallback_depth:
            self._fallback_depth -= 1
        elif (tag := self._tags.pop()) == "w:txbxContent":
            self._targets.pop()
        elif tag in _END_MARKS:
            self._targets[-1].append(_END_MARKS[tag])


def decode_docx(content: bytes) -> tuple[str, list[str]]:
    """Decode a DOCX file. Paragraphs end in CR, table cells end in U+0007, and line breaks become U+000B."""
    handler = _DocumentTextParser()
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler = handler.start
    parser.CharacterDataHandler = handler.characters
    parser.EndElementHandler = handler.end
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package, package.open(
            "word/document.xml"
        ) as part:
            parser.ParseFile(part)
    except _CORRUPT_FILE_ERRORS as error:
        raise CorruptDocument(str(error)) from error
    return "".join(handler.body), ["".join(box) for box in handler.boxes]


@dataclass(frozen=True)
class CommandDecoder:
    """Runs an external converter on the executors that reads stdin and writes UTF-8 text to stdout.

    The converter prints the body, then each text box preceded by a NUL character. Invalid UTF-8 raises
    an error, since garbled text would otherwise be permanently marked as processed.

    Only the exit statuses in ``corrupt_statuses`` quarantine a file. All other failures are retryable,
    so a misconfigured converter cannot permanently block valid documents.
    """

    command: tuple[str, ...]
    timeout: float = 120.0
    corrupt_statuses: tuple[int, ...] = ()

    def __call__(self, content: bytes) -> tuple[str, list[str]]:
        result = subprocess.run(
            self.command,
            input=content,
            capture_output=True,
            timeout=self.timeout,
            check=False,
        )
        message = result.stderr.decode(errors="replace").strip()
        if result.returncode in self.corrupt_statuses:
            raise CorruptDocument(message)
        if result.returncode:
            raise ChildProcessError(
                f"The converter ended with status {result.returncode}. {message}"
            )
        body, *boxes = result.stdout.decode().split("\0")
        return body, boxes


@dataclass(frozen=True)
class LegacyDecoder:
    """Decodes a ``.doc`` file based on its file signature, as a desktop editor does.

    A renamed DOCX is decoded directly, while binary Word and RTF files use the configured decoders. RTF falls
    back to ``binary`` if ``rtf`` is not set. Anything else, such as a saved error page, is treated as corrupt.
    """

    binary: Decoder | None = None
    rtf: Decoder | None = None

    def __call__(self, content: bytes) -> tuple[str, list[str]]:
        for file_type, decoder in (
            ("zip", decode_docx),
            ("legacy", self.binary),
            ("rtf", self.rtf or self.binary),
        ):
            if content.startswith(SIGNATURES[file_type]):
                if decoder is None:
                    raise UnsupportedDocument(f"no decoder for {file_type} files")
                return decoder(content)
        raise CorruptDocument("not a Word document")
