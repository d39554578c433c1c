"""Records of single large files, cut at every possible place and compared with plain readers."""

import csv
import io
import json

import pyarrow as pa
import pytest

from geoevents.sources import splits

ROWS = [["id", "what"], ["1", 'a\nb "q", c'], ["2", '""'], ["3", ""], ["4", "é\r\n\n"], ["5", "plain"], ["6", '\n"\n']]
FEATURES = [{"properties": {"a": 'x"],[{\\', "features": [1, {"b": "\\\\"}]}}, None, {"properties": {}}, {"é": [[], {}]},
            {"s": "\\" * 9 + '"'}, {"deep": [[[{"features": []}]]]}]


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_csv_records_do_not_depend_on_chunks(spark, tmp_path, chunk):
    for name, end in (("a b%20.csv", "\n"), ("b+.csv", "\r\n")):
        out = io.StringIO()
        csv.writer(out, lineterminator=end).writerows(ROWS)
        (tmp_path / name).write_bytes((out.getvalue() + end).encode().removesuffix(end.encode() * 2))
    (tmp_path / "empty.csv").write_bytes(b"")
    found = splits.csv_records(spark, str(tmp_path), chunk).orderBy("path", "at").collect()
    assert [next(csv.reader(io.StringIO(r.value, newline=""))) for r in found] == ROWS * 2
    heads = splits.csv_headers(spark, str(tmp_path)).collect()
    assert [r.value.strip() for r in heads] == ["id,what"] * 2


@pytest.mark.parametrize("chunk", [1, 5, 1000])
@pytest.mark.parametrize("indent", [None, 2])
def test_json_elements_do_not_depend_on_chunks(spark, tmp_path, chunk, indent):
    whole = {"links": [{"x": 1}], "crs": {"properties": {"features": [7]}}, "features": FEATURES, "after": [{"y": [2]}]}
    (tmp_path / "one.geojson").write_text(json.dumps(whole, indent=indent, ensure_ascii=False), "utf-8")
    found = splits.json_elements(spark, str(tmp_path / "one.geojson"), "features", chunk).orderBy("at").collect()
    assert [json.loads(r.value) for r in found] == FEATURES
    (tmp_path / "two.json").write_text(json.dumps(FEATURES, indent=indent), "utf-8")
    found = splits.json_elements(spark, str(tmp_path / "two.json"), chunk=chunk).orderBy("at").collect()
    assert [json.loads(r.value) for r in found] == FEATURES


def test_empty_and_missing_arrays(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"features": [ ], "other": [1]}')
    assert splits.json_elements(spark, str(tmp_path), "features").count() == 0
    for wanted, why in (("feature", "no array 'feature' in"), (None, "no array in")):
        with pytest.raises(Exception, match=why):
            splits.json_elements(spark, str(tmp_path), wanted).collect()
    (tmp_path / "a.json").write_text('{"features": [1, 2')
    with pytest.raises(Exception, match="the array has no end"):
        splits.json_elements(spark, str(tmp_path), "features").collect()


def test_compressed_files_are_refused(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(b"x")
    with pytest.raises(Exception, match="compressed files cannot be split: .*a.csv.gz"):
        splits.csv_records(spark, str(tmp_path)).collect()


def test_records_are_handed_over_in_small_batches():
    rows = pa.RecordBatch.from_pydict({"value": ["x" * 1000] * 500 + ["y" * 5000]})
    found = list(splits.slices(rows, 10_000))
    assert pa.Table.from_batches(found).to_pydict() == rows.to_pydict()
    assert len(found) > 50 and max(b.num_rows for b in found) <= 10
    assert [b.num_rows for b in splits.slices(rows, 1)] == [1] * 501
