"""File formats: raw listing files, business JSON, incident CSV, feature text, snapshots."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans import cleaning, features
from stayscope.sources import files
from stayscope.schemas import FEATURE_COLUMNS, INCIDENT_FILE_SCHEMA

HEADER = ",".join(f"c{i}" if i else "id" for i in range(62))


def _listing_line(listing_id, price='"$1,200.00"', lat="43.65", lon="-79.38", last=""):
    fields = [""] * 62
    fields[0] = str(listing_id)
    fields[1] = f"https://example.invalid/rooms/{listing_id}"
    fields[15], fields[16] = lat, lon
    fields[21], fields[22], fields[23] = "1.5", "2", "3"
    fields[25] = '"{Wifi,""Hot water"",Kitchen}"'
    fields[27] = price
    fields[46], fields[51] = "95", "9"
    fields[61] = last
    return ",".join(fields)


def test_listing_files_read_and_clean(spark, tmp_path):
    # made-up export files: headers (also mid-file), a broken record, wrong widths
    folder = tmp_path / "toronto" / "2018-05-12"
    folder.mkdir(parents=True)
    lines = [HEADER, _listing_line(1), _listing_line(2, price="N/A"),
             _listing_line(3, price=" $85.00 ", last="1.25"), HEADER,
             _listing_line(4) + ",extra", _listing_line(5)[:-1].rsplit(",", 1)[0],
             '7,"a summary broken', 'over two lines",x', "", _listing_line(1)]
    (folder / "listings-2018-05-12.shard-000-0.csv").write_text("\n".join(lines) + "\n")
    raw = files.read_listing_files(spark, str(tmp_path))
    cleaned = {r["id"]: r for r in cleaning.clean_listing_lines(raw).collect()}
    assert set(cleaned) == {1, 3}
    assert float(cleaned[1]["price"]) == 1200.0 and float(cleaned[3]["price"]) == 85.0
    assert cleaned[1]["reviews_per_month"] == 0.0 and cleaned[3]["reviews_per_month"] == 1.25
    assert cleaned[1]["amenities"] == '{Wifi,"Hot water",Kitchen}'
    assert str(cleaned[1]["last_scraped"]) == "2018-05-12"
    status = [r["status"] for r in cleaning.listing_line_status(raw, one_per_line=False).collect()]
    assert sorted(status) == sorted(["header", "ok", "no_price", "ok", "header", "wrong_width",
                                     "wrong_width", "short", "short", "empty", "ok"])


def test_business_json_with_declared_schema(spark, tmp_path):
    # made-up business records
    rows = [
        {"business_id": "a" * 22, "name": "Cafe", "address": "", "city": "Toronto", "state": "ON",
         "postal_code": "M5V", "latitude": 43.65, "longitude": -79.38, "stars": 4.5,
         "review_count": 10, "is_open": 0, "categories": "Cafes, Coffee & Tea", "hours": {"x": 1}},
        {"business_id": "b" * 22, "name": "Garage", "address": "1 Rd", "city": "toronto",
         "state": "ON", "latitude": 43.6, "longitude": -79.4, "stars": 3.0, "review_count": None,
         "is_open": 1, "categories": "Food"},
        {"business_id": "c" * 22, "name": "Trucks", "address": "2 Rd", "city": "Toronto",
         "state": "ON", "latitude": 43.6, "longitude": -79.4, "stars": 3.0, "is_open": 1,
         "categories": "Food Trucks"},
    ]
    path = tmp_path / "business.json"
    path.write_text("\n".join(json.dumps(r) for r in rows))
    df = files.read_business_json(spark, str(path))
    inferred = files.read_business_json(spark, str(path), schema=None)
    assert "hours" in inferred.columns and inferred.count() == 3
    kept = cleaning.clean_businesses(df).collect()
    assert [r["business_id"] for r in kept] == ["a" * 22]
    assert kept[0]["city"] == "TNT" and kept[0]["categories"] == ["Cafes", "Coffee & Tea"]
    assert kept[0]["is_open"] == 0


def test_incident_csv_drops_repeated_headers(spark, tmp_path, tiny_dir):
    source = spark.read.parquet(os.path.join(tiny_dir, "incidents.parquet")).limit(50) \
        .select(INCIDENT_FILE_SCHEMA.names)
    out = str(tmp_path / "incidents")
    source.coalesce(1).write.options(header=True, ignoreTrailingWhiteSpace=False).csv(out)
    part = next(p for p in os.listdir(out) if p.endswith(".csv"))
    text = open(os.path.join(out, part)).read().splitlines()
    joined = tmp_path / "joined"
    joined.mkdir()
    # two exports concatenated: the second header now sits mid-file
    (joined / "incidents.csv").write_text("\n".join(text[:20] + [text[0]] + text[20:]) + "\n")
    back = files.read_incident_csv(spark, str(joined))
    assert back.count() == 50
    assert sorted(map(str, back.collect())) == sorted(map(str, source.select(back.columns).collect()))


def test_large_export_is_read_in_parts(spark, tmp_path):
    # made-up reports: every 7th has a quoted field of several lines, some longer than a block
    names = INCIDENT_FILE_SCHEMA.names
    rows = []
    for i in range(3000):
        own = dict.fromkeys(names, "") | {"objectid": str(i), "reporteddate": "2015-01-01T00:00:00.000Z", "offence": "Assault"}
        if i % 7 == 0:
            own["premisetype"] = '"a ""quoted""\n' + "line, of text\n" * (1 + 500 * (i % 1001 == 0)) + '\nend"'
        rows.append(",".join(own[name] for name in names))
    header = ",".join(names)
    (tmp_path / "plain.csv").write_text("\n".join([header, *(row for i, row in enumerate(rows) if i % 7)]) + "\n")
    (tmp_path / "broken.csv").write_text("\n".join([header, *rows[:1500], header, *rows[1500:]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        back = files.read_incident_csv(spark, str(tmp_path))
        assert back.rdd.getNumPartitions() > 10
        found = back.select("objectid", "premisetype", "offence").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(r.objectid for r in found) == sorted([*range(3000), *(i for i in range(3000) if i % 7)])
    assert all(r.offence == "Assault" for r in found)
    texts = {r.objectid: r.premisetype for r in found if r.objectid % 7 == 0}
    assert texts[7] == 'a "quoted"\nline, of text\n\nend' and texts[0].count("\n") == 503


def test_feature_text_round_trip(spark, tmp_path, tiny_dir):
    table = jobs.feature_table(spark, tiny_dir)
    path = str(tmp_path / "features")
    files.write_feature_text(table, path)
    with pytest.raises(Exception):
        files.write_feature_text(table, path)
    back = files.read_feature_text(spark, path)
    expected = table.dropna(how="any", subset=list(FEATURE_COLUMNS))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_feature_text_line_checks(spark):
    # made-up lines: a price with '$', an empty field, 11 and 13 fields
    good = "1,43.6,-79.3,1.0,1.0,1.0,90.0,9.0,3,40,120.0,4.0"
    lines = [good, good.replace("120.0", "$120.0"), good.replace(",9.0,", ",,"),
             good.rsplit(",", 1)[0], good + ",5"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    out = files.parse_feature_lines(df).collect()
    assert len(out) == 1 and out[0]["price"] == 120.0 and out[0]["num_crimes_in_neighborhood"] == 40


def test_snapshots_round_trip(spark, tmp_path, tiny_dir):
    listings, businesses, incidents = jobs._inputs(spark, tiny_dir)
    folder = str(tmp_path / "snapshots")
    files.write_snapshots(listings, businesses, incidents, folder)
    back = files.read_snapshots(spark, folder)
    for original, reloaded in zip((listings, businesses, incidents), back):
        assert reloaded.columns == original.columns
        assert sorted(map(str, reloaded.collect())) == sorted(map(str, original.collect()))


def test_listing_records_keep_line_breaks(spark, tmp_path):
    # made-up export: the second record's summary (field 5) holds a line break
    folder = tmp_path / "toronto" / "2018-07-07"
    folder.mkdir(parents=True)
    broken = _listing_line(8).split(",")
    broken[5] = '"Sunny room\nnear the park"'
    text = "\n".join([HEADER, _listing_line(7), ",".join(broken), _listing_line(9) + ",extra"])
    (folder / "listings-2018-07-07.shard-000-0.csv").write_text(text + "\n")
    by_line = cleaning.clean_listing_lines(files.read_listing_files(spark, str(tmp_path)))
    assert sorted(r["id"] for r in by_line.collect()) == [7]
    records = files.read_listing_records(spark, str(tmp_path))
    by_record = cleaning.clean_listings(cleaning.parse_listing_records(records))
    rows = {r["id"]: r for r in by_record.collect()}
    assert sorted(rows) == [7, 8]
    assert float(rows[8]["price"]) == 1200.0 and str(rows[8]["last_scraped"]) == "2018-07-07"


def test_snapshot_keeps_empty_text_nulls_and_separators(spark, tmp_path):
    # made-up rows: empty text, NULL, a tab, a quote and a line break inside fields
    rows = [("a", "", None, ["x", "y z"]), ("b", None, "tab\there", []),
            ("c", 'say "hi"', "two\nlines", None)]
    df = spark.createDataFrame(rows, "k string, t string, u string, labels array<string>")
    path = str(tmp_path / "snap")
    files.write_snapshot(df, path)
    back = files.read_snapshot(spark, path, df.schema, ("labels",))
    got = {r["k"]: r for r in back.collect()}
    assert got["a"]["t"] == "" and got["a"]["u"] is None and got["a"]["labels"] == ["x", "y z"]
    assert got["b"]["t"] is None and got["b"]["u"] == "tab\there"
    assert got["c"]["t"] == 'say "hi"' and got["c"]["u"] == "two\nlines"
    assert got["c"]["labels"] is None


def test_raw_file_flow_equals_table_flow(spark, tiny_dir, tmp_path):
    """Export files, business JSON and incident CSV give the same feature table as the tables."""
    from stayscope.sources.tables import read_table

    raw = tmp_path / "raw"
    lines = read_table(spark, tiny_dir, "listing_lines")
    for name in sorted(r[0] for r in lines.select("file_name").distinct().collect()):
        text = [r["line"] for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        path = raw / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(text) + "\n")
    read_table(spark, tiny_dir, "businesses").coalesce(1).write.json(str(raw / "business.json"))
    read_table(spark, tiny_dir, "incidents").select(INCIDENT_FILE_SCHEMA.names).coalesce(1).write.option("header", "true") \
        .csv(str(raw / "incidents.csv"))

    from_files = features.feature_table(
        cleaning.current_listings(cleaning.clean_listing_lines(
            files.read_listing_files(spark, str(raw / "toronto")))),
        cleaning.clean_businesses(files.read_business_json(spark, str(raw / "business.json"))),
        cleaning.clean_incidents(files.read_incident_csv(spark, str(raw / "incidents.csv"))))
    from_tables = features.feature_table(
        cleaning.current_listings(cleaning.clean_listing_lines(lines)),
        cleaning.clean_businesses(read_table(spark, tiny_dir, "businesses")),
        cleaning.clean_incidents(read_table(spark, tiny_dir, "incidents")))
    got, expected = sorted(map(tuple, from_files.collect())), sorted(map(tuple, from_tables.collect()))
    assert got and len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:-1] == b[:-1] and a[-1] == pytest.approx(b[-1], rel=1e-12)
