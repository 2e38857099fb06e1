"""Round trip of made-up pages through archives, and the normalised files themselves."""

import gzip
import hashlib
import json
from collections import defaultdict

from learnmart.llm.warc import (normalise_archives, read_archives, records, with_originals,
                                write_archives)


def test_round_trip(spark, tmp_path):
    long, other = "é<p>" * 300, "x\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "http://a.example/", long), (7, None, long), (3, "http://b.example/ \r\nx", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (8, "u", ""), (9, "u", other), (9, "u", other), (None, "u", other), *[(i, "u", "z" * i) for i in range(900, 1100, 3)]]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, archive string").repartition(3)
    found = with_originals(write_archives(pages, f"{tmp_path}/raw", archive_bytes=20_000))
    archives = normalise_archives(found, f"file://{tmp_path}/new")
    got = sorted(((r.page_id or -1, *r[1:]) for r in read_archives(archives).collect()), key=str)
    groups = defaultdict(list)
    for page, _, html in rows:
        groups[html or ""].append(page or -1)
    expected = []
    for html, owners in groups.items():
        data = html.encode()
        for i, page in enumerate(sorted(owners, reverse=True)):
            again = len(data) >= 1000 and i > 0
            expected.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", max(owners) if again else None))
    assert got == sorted(expected, key=str)
    seen = 0
    for row in archives.collect():
        data = open(row.archive.removeprefix("file://"), "rb").read()
        for line in open(row["index"].removeprefix("file://")):
            entry = json.loads(line)
            member = gzip.decompress(data[entry["offset"]:entry["offset"] + entry["length"]])
            assert member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
            seen += 1
        assert len(list(records(iter([data[i:i + 7] for i in range(0, len(data), 7)])))) == len(open(row["index"].removeprefix("file://")).readlines())
    assert seen == len(rows)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    found = with_originals(write_archives(pages, f"{tmp_path}/raw"))
    assert read_archives(normalise_archives(found, f"{tmp_path}/new")).count() == 0
