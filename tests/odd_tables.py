"""A small edge-case dataset. All rows are synthetic, and the malformed values are intentional."""

import json
import random

from tests.support import (
    FILES_URL,
    LEGACY_BYTES,
    at,
    docx,
    make_zip_package,
    page,
    paragraph,
)

SOURCES = ["bills", "plenum", "committees", "agendas"]
PATHS = [
    None,
    "",
    "doc",
    f"{FILES_URL}16/a.doc",
    f"{FILES_URL}17/a.doc",
    f"{FILES_URL}49/b.DOCX",
    f"{FILES_URL}50/c.Doc",
    f"{FILES_URL}-3/d.txt.docx",
    f"{FILES_URL}+7/d.docx",
    f"{FILES_URL}007/e f.docx",
    f"{FILES_URL}7.5/_g.docx",
    f"{FILES_URL} 8/h.docx",
    f"{FILES_URL}-99999999999/i.docx",
    f"{FILES_URL}/MEDIA/14/j.wmv",
    f"{FILES_URL}x/{FILES_URL}12/k.pdf",
    f"{FILES_URL}16/a.doc?v=2",
    f"{FILES_URL}16/readme",
    f"{FILES_URL}0",
    f"{FILES_URL}3/\U0001f600.docx",
    f"{FILES_URL}3/\uff5e.docx",
    "https://www.example.org/view.ASPX?id=7",
]
NAMES = sorted({path.rsplit("/", 1)[-1] for path in PATHS if path})
TEXTS = [
    "",
    " \r\n",
    "a\xa0b\u2003c\x1cd",
    "a\r\x07\r\x07",
    "\ufeff",
    "\x07x\x00 \x9f\x7f",
    "\u200b \u180e",
    "one two",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>502</html>",
    '{"value": [{"Id": 1}]',
    '{"value": []} trailing',
    '{"value": []},{"value": []}',
    '[{"value": []}]',
    "{'value': []}",
    '{"Value": []}',
    '{"value": null}',
    '{"value": "[]"}',
    '{"value": {"Id": 1}}',
]
TIMES = [
    None,
    "",
    "unknown",
    "2019-02-30T10:11:12",
    "2024-06-01T00:02:00",
    "2024-06-01T00:02:00.5",
]
CONTENTS = [
    None,
    b"",
    b"<html>busy</html>",
    b"{\\rtf1 x}",
    b"%PDF-1.4",
    LEGACY_BYTES,
    docx(paragraph(" ")),
    docx(paragraph("one two")),
    docx(paragraph("three")),
    docx(paragraph("four five six")),
    docx(paragraph("cut"))[:-30],
    make_zip_package("other.xml", "<a/>"),
]
CSV_FILES = {
    "download": [
        'FilePath,Id,Kind\r\n"a,""b""\r\nc.doc",1, x \r\n\r\nd.doc,2,\r\nd.doc,2,\r\ne.doc,x,k\r\n,3,k\r\nf.doc,4\r\n',
        "Id,FilePath\n5,g.doc\n6,h.doc,extra\n 7,i.doc\n8,j.doc",
        "id,FilePath\n9,k.doc\n",
    ],
    "error": [
        'error,doc\n"Boom: a\n\nb","{""Id"": 1}"\n,\n"",x\nlonely\n',
        "doc\nonly\n",
        "doc,error\r\n",
        "",
    ],
    "quarantine": [
        'doc_name\r\na.doc\r\n\r\n""\r\n a.doc\r\nb,c\r\na.doc',
        "other,doc_name\n1,z.doc\n",
    ],
}


def _generate_responses(rng, sources, make_record):
    tokens = [None, "1L", "2L", "3L", "", "01L"]
    for response_id in rng.sample(range(1000), 110):
        range_id = rng.randrange(12)
        source = sources[range_id % len(sources)]
        records = [make_record() for _ in range(rng.choice([0, 1, 2, 5]))]
        body = (
            page(records, rng.choice(tokens), source)
            if rng.random() < 0.7
            else rng.choice(BAD_BODIES)
        )
        yield response_id, range_id, source, rng.choice(tokens), at(
            rng.randrange(4) * 30
        ), body


def generate_edge_case_tables(seed=7):
    """Generate rows for every table from low-cardinality values so that ties, duplicates, nulls and cycles are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(
            choice([0, 1, 2, 30, 31, 60, 90, 120, 24 * 60]),
            microseconds=choice([0, 0, 0, 1]),
        )

    def sample_fields(record):
        return dict(rng.sample(list(record.items()), len(record) - choice([0, 0, 1])))

    def random_id():
        return choice(
            [
                rng.randrange(25),
                str(rng.randrange(25)),
                rng.randrange(25),
                "n/a",
                1.5,
                None,
            ]
        )

    def make_document_record():
        extra = choice(
            [
                {},
                {},
                {"Remark": choice(["x", None])},
                {"Stage": choice([1, "2", 2**40])},
                {"Public": True},
            ]
        )
        return sample_fields(
            {
                "Id": random_id(),
                "FilePath": choice(PATHS),
                "Updated": choice(TIMES),
                "Title": choice(TEXTS),
            }
            | extra
        )

    def make_metadata_record():
        term = choice([16, "17", "n/a", "", None, -1])
        record = {
            "Id": random_id(),
            "Term": term,
            "ParentId": random_id(),
            "Updated": choice(TIMES),
            "Start": choice(TIMES),
        }
        return sample_fields(record)

    def make_shape():
        return choice(
            [None, {"type": choice([17, 17, 1, None]), "text": choice([None, *TEXTS])}]
        )

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    manifest = [
        (
            page_id,
            pos,
            source,
            rng.randrange(25),
            choice([None, *range(6)]),
            choice([None, "minutes"]),
            choice([None, "t"]),
        )
        + (choice(PATHS), choice([None, random_timestamp()]), random_timestamp())
        for source in SOURCES
        for page_id in (
            f"{source}_1L",
            f"{source}_2L",
            f"{source}_9L",
            "last_json_1",
            "\U0001f600",
            "\uff5e",
        )
        for pos in rng.sample(range(9), choice([1, 2, 6]))
    ]
    statuses = [None, "ok", "blank", "corrupt", "no_decoder", "http_error", "error"]
    docs = [
        None,
        "",
        "[]",
        *(json.dumps({"FilePath": path}) for path in PATHS),
        f'{{"FilePath": "{FILES_URL}1/z.doc", "Id',
    ]
    errors = [
        None,
        "",
        "Timeout: x",
        "timeout:y",
        "Bad Gateway: z",
        "x\nTimeout: y",
        ":",
    ]
    counts = [None, "", "7", " 12\r\n", "-3", "1e3", "9" * 19, "<html>5</html>"]
    links = [
        None,
        "?$skiptoken=1L",
        "?$skiptoken=2L",
        "?$skiptoken=",
        "?$skiptoken=none",
        "?$top=1",
    ]
    ledger_files = [
        (ledger, content)
        for ledger, contents in CSV_FILES.items()
        for content in contents
    ]
    return {
        "feeds": [
            (source, "document")
            for source in ("bills", "plenum", "committees", "petitions")
        ]
        + [("plenum_sessions", "metadata"), ("committee_list", "metadata")],
        "feed_ranges": [
            (range_id, SOURCES[range_id % 4], choice(counts), choice(links))
            for range_id in range(1, 15)
        ],
        "feed_responses": list(_generate_responses(rng, SOURCES, make_document_record)),
        "metadata_responses": list(
            _generate_responses(
                rng, ["plenum_sessions", "committee_list"], make_metadata_record
            )
        ),
        "manifest": with_duplicates(manifest),
        "file_responses": [
            (
                row_id,
                choice(SOURCES),
                choice(PATHS[1:]),
                random_timestamp(),
                choice([200] * 6 + [404, None]),
                choice(CONTENTS),
            )
            for row_id in range(70)
        ],
        "word_contents": [
            (
                row_id,
                choice(SOURCES),
                choice(NAMES),
                random_timestamp(),
                choice([None, *TEXTS]),
                choice([None, [], [make_shape(), make_shape()]]),
            )
            for row_id in range(80)
        ],
        "text_files": [
            (
                name + choice([".txt", ".txt", ".txt.txt", ".tmp"]),
                source,
                random_timestamp(),
            )
            + (choice(TEXTS).encode() + choice([b"", b"", b"\xff"]),)
            for source in SOURCES
            for name in rng.sample(NAMES, 6)
        ],
        "download_log": with_duplicates(
            [
                (
                    rng.randrange(3),
                    choice(SOURCES),
                    rng.randrange(25),
                    None,
                    choice(PATHS[1:]),
                    choice(statuses),
                    random_timestamp(),
                )
                for _ in range(90)
            ]
        ),
        "error_log": with_duplicates(
            [
                (1, choice(SOURCES), choice(docs), choice(errors), random_timestamp())
                for _ in range(60)
            ]
        ),
        "quarantine": [
            (name,) for name in (None, "h.docx", "h.docx", "A.DOC", "k.pdf", "gone.doc")
        ],
        "ledger_files": [
            (row_id, 1, name, "bills", random_timestamp(), text)
            for row_id, (name, text) in enumerate(ledger_files)
        ],
    }
