"""Extended-JSON dumps: arrays over many lines and JSON Lines read alike; malformed input fails."""

import json
import os
import tempfile

import pytest

from tessera.sources.dumps import read_signal_dump

# Made-up label documents for the test.
DOCS = [
    {"customer_id": 1, "product_id": 10, "_id": {"$oid": "a1"}, "record_key": "k", "label_id": 310,
     "quantity": "", "label_value": 1, "timestamp": {"$date": "2024-04-20T12:00:00.123Z"}},
    {"customer_id": None, "product_id": 11, "_id": {"$oid": "a2"}, "record_key": "k2", "label_id": 311,
     "quantity": None, "label_value": None, "timestamp": None},
]


def _write(text):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_array_and_lines_layouts_agree(spark):
    array = read_signal_dump(spark, _write(json.dumps(DOCS, indent=2)), "label")
    lines = read_signal_dump(spark, _write("\n".join(json.dumps(d) for d in DOCS)), "label", layout="lines")
    assert _rows(array) == _rows(lines)
    first = [r for r in array.collect() if r.doc_id == "a1"][0]
    assert first.ts.isoformat() == "2024-04-20T12:00:00.123000"
    assert first.label_value == 1 and first.quantity == ""


def test_malformed_documents_fail(spark):
    # A deliberately truncated document, made up for the test.
    with pytest.raises(Exception):
        read_signal_dump(spark, _write('[{"customer_id": 1, "_id": {"$oid": "x"},'), "label").collect()
