"""Tests for malformed and edge-case JSON, using synthetic data."""

from queixario.jobs import JOBS
from tests.support import make_site_file


def test_parse_ok_requires_explicit_null_error_status(spark, landing):
    cases = {
        '{"metadata":{"a":1,"a":2},"error_status":null}': True,
        '{"error_status":"null"}': False,
        '{"error_status":[]}': False,
        '{"metadata":{"error_status":null}}': False,
        "[]": False,
        '{"error_status":null}] junk': None,
    }
    paths = [f"/{i}.pdf" for i in range(len(cases))]
    landing.add("site_files", [make_site_file(path, "") for path in paths])
    landing.add(
        "document_replies",
        [{"path": path, "parsed": payload} for path, payload in zip(paths, cases)],
    )
    documents = (
        JOBS["bronze_documentation"](spark, landing.path).orderBy("path").collect()
    )
    assert [row.parse_ok for row in documents] == list(cases.values())
    assert documents[0].metadata == '{"a":1,"a":2}'
