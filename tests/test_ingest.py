"""Ingest of both raw layouts, from small hand-built inputs with worked answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleet_health.functions.columns import file_stem, parent_name
from fleet_health.operators import ingest as ing
from fleet_health.schemas import ARCHIVE_MEMBERS, RAW_NUMBER_FIELDS, STEP_RECORDS, TELEMETRY_ROWS
from fleet_health.sources import steps as stp
from fleet_health.sources import telemetry as tel

CSV_MEMBER = "plant_7/line_b/cell_12.csv"


def telemetry(spark, rows):
    padded = [tuple(list(r) + [None] * (11 - len(r))) for r in rows]
    return spark.createDataFrame(padded, TELEMETRY_ROWS)


@pytest.fixture()
def csv_rows(spark):
    # start, time, mode, charger V, battery temperature, load V, current, mosfet, resistor, mission.
    # The last two lines have nine fields, so their final 1 sits in the resistor column.
    a, b = "2025-03-04 08:00:00", "2025-03-05 09:30:00"
    return telemetry(spark, [
        (CSV_MEMBER, a, "0", "0", "8.0", "21.5", "", "", "", "", ""),
        (CSV_MEMBER, a, "30", "-1", "7.8", "27", "4.2", "1", "", "", "0"),
        (CSV_MEMBER, a, "90", "-1", "7.6", "44.5", "2.9", "3", "", "", "0"),
        (CSV_MEMBER, b, "91800", "1", "8.3", "NAN", "", "", "", "1", None),
        (CSV_MEMBER, b, "91845", "0", "8.1", "22.5", "", "", "", "1", None),
    ])


def test_csv_sample_clock(spark, csv_rows):
    rows = tel.ingest_csv(csv_rows).orderBy("sample_index").collect()
    assert [r["sample_index"] for r in rows] == [1, 2, 3, 4, 5]
    assert [r["sample_time_s"] for r in rows] == [0, 30, 90, 0, 45]
    assert rows[1]["sample_timestamp"] == dt.datetime(2025, 3, 4, 8, 0, 30)
    assert rows[3]["temperature_c"] is None
    assert rows[3]["temperature_resistor_c"] == 1.0 and rows[3]["mission_type_code"] is None
    assert rows[0]["mode_code"] == 0 and rows[0]["step_type"] == "rest"
    assert rows[1]["mission_label"] == "reference mission"


def test_bad_start_time_is_cycle_zero_and_late_lines_follow_time(spark):
    a = "2024-01-01 00:00:00"
    # A line that arrives late (file order is not time order) and one with a broken start time.
    rows = telemetry(spark, [
        ("f/r/u.csv", a, "10", "0", "8.0", "20"),
        ("f/r/u.csv", a, "5", "0", "8.0", "20"),
        ("f/r/u.csv", "not a time", "20", "", " 8.1 ", "nan"),
        ("f/r/u.csv", "2024-01-02 00:00:00", "30", "-1.0", "8.0", "20", "3.9", "1.0"),
    ])
    out = tel.ingest_csv(rows).orderBy("sample_index").collect()
    assert [r["experiment_time_s"] for r in out] == [5, 10, 20, 30]
    assert [r["cycle_id"] for r in out] == [1, 1, 0, 2]
    assert out[2]["mode_code"] == 0 and out[2]["voltage_charger_v"] == pytest.approx(8.1)
    assert out[2]["temperature_c"] is None and out[2]["cycle_start_time"] is None
    assert out[3]["mode_code"] == -1


def step_records(spark, rows):
    return spark.createDataFrame(rows, STEP_RECORDS)


def test_step_arrays_are_cut_to_the_shortest(spark):
    records = step_records(spark, [
        ("a/data/Matlab/X.mat", 0, None, "c", "17-SEP-2016 05:06:07", [0.0, 1.0, 2.0], [0.0, 1.0],
         [4.0, 4.0, 4.0], [1.0, 1.0, 1.0], [20.0, 20.0, 20.0]),
    ])
    rows = stp.ingest_steps(records).collect()
    assert len(rows) == 2
    assert rows[0]["step_comment"] == "unknown step" and rows[0]["mode_code"] == 1
    assert rows[0]["cycle_start_time"] == dt.datetime(2016, 9, 17, 5, 6, 7)


def test_union_keeps_duplicates_and_empty_input_keeps_columns(spark, csv_rows):
    csv = tel.ingest_csv(csv_rows)
    both = stp.union_samples(csv, csv)
    assert both.count() == 10
    empty = stp.empty_samples(spark)
    assert len(empty.columns) == 25 and empty.count() == 0


def test_archive_selection_and_layout(spark):
    when = dt.datetime(2025, 1, 1)
    listing = spark.createDataFrame([
        ("z1.zip", "fleet/b.csv", 10, when), ("z1.zip", "fleet/a.csv", 10, when),
        ("z1.zip", "__MACOSX/fleet/._a.csv", 1, when), ("z1.zip", "readme.txt", 1, when),
        ("z2.zip", "walk/data/Matlab/CELL1.mat", 5, when), ("z3.zip", "notes.pdf", 5, when),
    ], ARCHIVE_MEMBERS)
    chosen = ing.select_archive_members(listing, max_assets=1).collect()
    assert {(r["archive_path"], r["member_name"]) for r in chosen} == {("z1.zip", "fleet/a.csv"),
                                                                         ("z2.zip", "walk/data/Matlab/CELL1.mat")}
    layouts = {r["archive_path"]: (r["layout"], r["data_members"]) for r in ing.archive_layout(listing).collect()}
    assert layouts == {"z1.zip": ("csv", 2), "z2.zip": ("steps", 1), "z3.zip": ("unsupported", 0)}
    with pytest.raises(ing.UnsupportedArchiveError):
        ing.require_supported(ing.archive_layout(listing))


def test_parse_report_counts(spark, csv_rows):
    report = tel.parse_report(csv_rows.unionByName(csv_rows.limit(1))).first()
    assert report["rows"] == 6 and report["repeated_rows"] == 1
    assert report["bad_numbers"] > 0 and report["bad_start"] == 0
    assert tel.quarantine_lines(csv_rows).count() == 0
    assert csv_rows.select(F.col("source_file")).distinct().count() == 1


def test_extreme_and_suffixed_numbers_do_not_stop_the_job(spark):
    start = "2025-03-04 08:00:00"
    values = ["1.5d", "7f", "inf", "1e20", "1e999", "0x10", " -1.5e0 ", ".5"]
    rows = telemetry(spark, [("f/r/u.csv", start, v, v, v, v) for v in values])
    out = tel.ingest_csv(rows).collect()
    assert len(out) == len(values)
    assert sorted(r["temperature_c"] for r in out if r["temperature_c"] is not None) == [-1.5, 0.5, 1e20]
    assert tel.parse_report(rows).first()["bad_numbers"] > 0


def test_number_fields_are_read_without_regular_expressions(spark, csv_rows, capsys):
    # A table of readings has nine number fields a line, so an expression on each weighs heavily.
    tel.parse_telemetry(csv_rows).select("source_file", *[name for _, name in RAW_NUMBER_FIELDS]).explain()
    assert "RLIKE" not in capsys.readouterr().out


@pytest.mark.parametrize("text, expected", [
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)), ("2025-02-29 00:00:00", None), ("2025-01-01 24:00:00", None),
    ("2025-01-01 00:00:00\n", None), (" 2025-01-01 00:00:00", None), ("2025-01-01T00:00:00", None), ("3025-01-01 00:00:00", None),
])
def test_start_times_have_one_form(spark, text, expected):
    assert spark.range(1).select(tel.parse_start_time(F.lit(text))).first()[0] == expected


def test_names_come_from_the_path(spark):
    paths = ["a/b/c.csv", "c.csv", "/c.csv", "a//c.csv", ".csv", "a/c.tar.gz", "a/", ""]
    frame = spark.createDataFrame([(p,) for p in paths], "p string").select(file_stem(F.col("p")), parent_name(F.col("p")))
    assert [tuple(r) for r in frame.collect()] == [
        ("c", "b"), ("c", ""), ("c", ""), ("c", ""), (".csv", ""), ("c.tar", "a"), ("", "a"), ("", ""),
    ]
