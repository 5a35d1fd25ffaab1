"""Extract text from downloaded files. Document failures are reported as a row status and never raised."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    size,
    when,
)

from docketry.functions import paths, text
from docketry.operators.downloads import is_delivered
from docketry.operators.keyed import latest_per_key
from docketry.runtime import ARROW_BATCH_BYTES, with_column_evaluated_once
from docketry.sources.binary_word import decode_binary_word
from docketry.sources.decoders import (
    CorruptDocument,
    Decoder,
    LegacyDecoder,
    UnsupportedDocument,
    decode_docx,
)

# Decoders keyed by lowercase extension. By default, ``.doc`` files are stored but not decoded.
DEFAULT_DECODERS: Mapping[str, Decoder] = {"docx": decode_docx}
WORD_DECODERS: Mapping[str, Decoder] = {
    "docx": decode_docx,
    "doc": LegacyDecoder(decode_binary_word),
}

# Destination table for each status. Other statuses are only logged.
DESTINATIONS = {"ok": "texts", "corrupt": "quarantine", "error": "error_log"}

_DECODE_RESULT_TYPE = pa.struct(
    [
        ("body", pa.string()),
        ("boxes", pa.list_(pa.string())),
        ("failure", pa.string()),
        ("message", pa.string()),
    ]
)


def _decode(decoder: Decoder, content: bytes | None) -> dict:
    try:
        body, boxes = decoder(content or b"")
        return {
            "body": body.encode(errors="replace"),
            "boxes": [box.encode(errors="replace") for box in boxes],
        }
    except CorruptDocument as error:
        return {"failure": "corrupt", "message": f"CorruptDocument: {error}"}
    except UnsupportedDocument as error:
        return {"failure": "no_decoder", "message": f"UnsupportedDocument: {error}"}
    except Exception as error:
        return {"failure": "error", "message": f"{type(error).__name__}: {error}"}


def _decode_batch(
    decoders: Mapping[str, Decoder], formats: pa.Array, contents: pa.Array
) -> Iterator[pa.Array]:
    """Decode each file and flush the results by size, since a small file can decompress to a large text."""
    buffer, buffered_bytes = [], 0
    for file_format, content in zip(formats.to_pylist(), contents):
        result = _decode(decoders[file_format], content.as_py()) if file_format else {}
        buffer.append(result)
        buffered_bytes += len(result.get("body", b"")) + sum(
            map(len, result.get("boxes", ()))
        )
        if buffered_bytes >= ARROW_BATCH_BYTES:
            yield pa.array(buffer, _DECODE_RESULT_TYPE)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, _DECODE_RESULT_TYPE)


def _decoder_key() -> Column:
    return lower(paths.extension("file_path"))


def has_decoder(decoders: Mapping[str, Decoder]) -> Column:
    """Check whether a decoder is registered for the extension of ``file_path``."""
    return _decoder_key().isin(*decoders)


def extract_text(
    downloads: DataFrame, decoders: Mapping[str, Decoder] = DEFAULT_DECODERS
) -> DataFrame:
    """Decode each download and add a ``status``, plus ``text`` and ``n_boxes`` when the status is ``ok``.

    The other statuses are ``error``, ``http_error``, ``no_decoder``, ``corrupt`` and ``blank``.
    Only content that has a decoder is sent to Python. Evaluate the result under :func:`small_arrow_batches`.
    """

    @arrow_udf("body string, boxes array<string>, failure string, message string")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for formats, contents in batches:
            yield from _decode_batch(decoders, formats, contents)

    file_format = _decoder_key()
    is_decodable = is_delivered() & has_decoder(decoders)
    # Marked non-deterministic so that a later filter cannot make Spark decode a file twice.
    decoded = decode.asNondeterministic()(
        when(is_decodable, file_format), when(is_decodable, col("content"))
    )
    merged = _merge_body_and_boxes(
        downloads.withColumn("_decoded", decoded),
        col("_decoded.body"),
        col("_decoded.boxes"),
    )
    status = (
        when(col("http_status").isNull(), "error")
        .when(~is_delivered(), "http_error")
        .when(~is_decodable, "no_decoder")
        .when(col("_decoded.failure").isNotNull(), col("_decoded.failure"))
        .when(text.has_word(col("text")), "ok")
        .otherwise("blank")
    )
    return (
        merged.withColumns(
            {"status": status, "error": coalesce("error", "_decoded.message")}
        )
        .withColumns(
            {
                name: when(col("status") == "ok", col(name))
                for name in ("text", "n_boxes")
            }
        )
        .drop("_decoded")
    )


def _merge_body_and_boxes(df: DataFrame, body: Column, boxes: Column) -> DataFrame:
    non_blank_boxes = col("_boxes")
    text_cols = {
        "text": text.append_text_boxes(body, non_blank_boxes),
        "n_boxes": size(non_blank_boxes),
    }
    return (
        with_column_evaluated_once(df, "_boxes", text.non_blank_text_boxes(boxes))
        .withColumns(text_cols)
        .drop("_boxes")
    )


def destination() -> Column:
    """Return the destination table for a row's ``status``, or null if it has none."""
    return create_map(*[lit(item) for pair in DESTINATIONS.items() for item in pair])[
        col("status")
    ]


def extract_editor_texts(word_contents: DataFrame) -> DataFrame:
    """Merge the body and text boxes of each document opened in an editor into ``text``, dropping blank results."""
    opened = word_contents.filter(col("body").isNotNull())
    merged = _merge_body_and_boxes(
        opened, col("body"), text.extract_text_boxes(col("shapes"))
    )
    return merged.filter(text.has_word(col("text"))).drop("body", "shapes")


def as_text_files(texts: DataFrame, timestamp_col: str, *extra_cols: str) -> DataFrame:
    """Convert extracted texts to the text store schema, using ``timestamp_col`` as ``modified_at``."""
    return texts.select(
        paths.text_file_name("doc_name").alias("file_name"),
        "source",
        col(timestamp_col).alias("modified_at"),
        col("text").cast("binary").alias("content"),
        *extra_cols,
    )


def get_latest_editor_files(word_contents: DataFrame) -> DataFrame:
    """Return each document's latest editor text as a text file row with its ``open_id``."""
    files = as_text_files(extract_editor_texts(word_contents), "opened_at", "open_id")
    return latest_per_key(files, ["source", "file_name"], ["modified_at", "open_id"])
