"""Test CSV feeds, uploaded files and the synthetic feed. The malformed files are synthetic."""

from __future__ import annotations

import random

import pytest
from batchstar.quality.queries import feed_header_drift
from batchstar.schemas import FEED_FIELDS, FEED_FILES
from batchstar.sources import synthetic
from batchstar.sources.folder import read_table
from tests import plain
from tests.support import normalise_rows, collect_rows, stay, read_table_rows

REQUIRED_HEADER = "patient_id,admission_date,discharge_date"


@pytest.fixture(params=[2**27, 16], ids=["whole files", "tiny splits"])
def session(request, spark):
    """Return a session that reads small files either whole or in splits shorter than a line."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    return new_session


def test_header_drift_matches_reference_csv_parser(spark, data_dir):
    def compute_expected_drift(content):
        header, *lines = plain.parse_csv(content) or [[]]
        if sorted(header) == sorted(FEED_FIELDS):
            status = "ok" if header == list(FEED_FIELDS) else "reordered"
        else:
            status = "drifted" if header else "empty"
        return (
            status,
            ",".join(name for name in FEED_FIELDS if name not in header),
            ",".join(name for name in header if name not in FEED_FIELDS),
            len(lines),
            sum(len(line) < len(header) for line in lines),
            sum(len(line) > len(header) for line in lines),
        )

    uploads = read_table_rows(data_dir, FEED_FILES)
    expected = [
        (upload["file_id"], *compute_expected_drift(upload["content"]))
        for upload in uploads
    ]
    assert collect_rows(feed_header_drift(spark, data_dir)) == normalise_rows(expected)
