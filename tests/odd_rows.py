"""Small made-up export lines with the awkward cases the cleaning must handle.

Every line here is invented for the tests: headers (also repeated mid-file), empty and
all-comma lines, carriage returns, quoted commas that shift positions, blank, padded,
leading-zero, ZIP+4 and N/A ZIP codes, repeated lines and repeated keys.
"""

from __future__ import annotations

import datetime as dt

COMPLAINT_HEADER = "Unique Key,Created Date,Closed Date,Agency,Agency Name,Complaint Type,Descriptor," + ",".join(
    f"Col{i}" for i in range(7, 38)
)


def complaint_line(key, created="01/15/2019 01:16:14 AM", zip_code="10036", borough="MANHATTAN", lat="40.750000", lon="-73.990000", descriptor="1 or 2", status="Closed", resolution="done"):
    fields = [""] * 38
    fields[0] = str(key)
    fields[1] = created
    fields[2] = "01/20/2019 01:16:14 AM"
    fields[3] = "DHF"
    fields[4] = "Dept"
    fields[5] = "Food Poisoning"
    fields[6] = descriptor
    fields[7] = "Restaurant"
    fields[8] = zip_code
    fields[19] = status
    fields[21] = resolution
    fields[23] = borough
    if lat or lon:
        fields[35] = lat
        fields[36] = lon
        fields[37] = f'"({lat}, {lon})"'
    return ",".join(fields)


def complaint_values() -> list[str]:
    base = complaint_line(1)
    return [
        COMPLAINT_HEADER,
        base,
        base,  # exact repeat
        complaint_line(2),  # same five fields as key 1: merges
        complaint_line(3, zip_code=" 10036 "),
        complaint_line(4, zip_code="07030", borough="Unspecified"),
        complaint_line(5, zip_code="10036-1234"),
        complaint_line(6, zip_code="N/A", borough="queens"),
        complaint_line(7, zip_code="", borough=""),
        complaint_line(8, lat="40.1234565", lon="-73.9999999"),
        complaint_line(9, lat="12345.1", lon="x"),
        complaint_line(10, lat="", lon=""),  # no location: fewer tokens
        complaint_line(11, descriptor='"3, or more"'),  # quoted comma: 40 tokens
        complaint_line(12) + "\r",
        complaint_line(13, resolution='said "hi", left'),
        "",
        ",,,,",
        COMPLAINT_HEADER,
        "Unexpected line starting with U",
        complaint_line(14, created="not a date", zip_code="11201", borough="BROOKLYN"),
        complaint_line(1, status="Open"),  # key 1 again with another status
        complaint_line(15, created="02/01/2019 11:59:59 PM", zip_code="11201", borough="BROOKLYN"),
        complaint_line(16, zip_code="10001", borough="MANHATTAN"),
        complaint_line(17, zip_code="10002", borough="Manhattan"),
    ]


INSPECTION_HEADER = (
    "RESTAURANT_ID,NAME,BORO,BUILDING,STREET,ZIPCODE,PHONE,CUISINE,INSPECTION_DATE,ACTION,VIOLATION_CODE,"
    "VIOLATION_DESC,CRITICAL_FLAG,SCORE,GRADE,GRADE_DATE,RECORD_DATE,INSPECTION_TYPE,LATITUDE,LONGITUDE,"
    "COMMUNITY_BOARD,COUNCIL_DISTRICT,CENSUS_TRACT,BIN,BBL,NTA"
)


def inspection_line(rid=50000001, name="Cafe", boro="Manhattan", zip_code="10036", cuisine="Pizza", date="05/21/2020", desc="note", critical="Critical", score="12", grade="A", lat="40.7", lon="-73.9", geocoded=True):
    tail = ["102", "9", "064282", "1318234", "1226683900", "MA51"] if geocoded else [""] * 6
    fields = [str(rid), name, boro, "794", "MAIN ST", zip_code, "7185553900", cuisine, date, "Cited", "05F", desc, critical, score, grade, date, "05/22/2020", "Initial", lat, lon, *tail]
    return ",".join(fields)


def inspection_values() -> list[str]:
    return [
        INSPECTION_HEADER,
        inspection_line(),
        inspection_line(),  # exact repeat
        inspection_line(desc='"warm, wet, open"'),  # quoted comma in the middle: fields still found
        inspection_line(name='"Cafe, Inc"'),  # quoted comma in NAME: borough shifts, rejected
        inspection_line(grade="N"),
        inspection_line(grade="Z"),
        inspection_line(grade=""),  # N, Z and blank become one row
        inspection_line(grade="P", score="18"),
        inspection_line(grade="AB", score="17"),
        inspection_line(grade="AC"),
        inspection_line(grade="G"),
        inspection_line(critical="critical"),
        inspection_line(boro="BRONX"),
        inspection_line(boro="0"),
        inspection_line(zip_code="N/A"),
        inspection_line(zip_code="", score="20"),
        inspection_line(score="-1"),
        inspection_line(score="99999999999"),
        inspection_line(score="", grade="", date="01/01/1900"),
        inspection_line(zip_code="10001", boro="Brooklyn", score="30"),
        inspection_line(zip_code="10001", boro="Manhattan", score="5", critical="Not Critical"),
        inspection_line(zip_code="07030", boro="Queens", score="13"),
        inspection_line(lon="", geocoded=False),
        "1,2,3,4,5,6,7,8,9,10,11,12,13",  # 13 tokens: short
        "",
        INSPECTION_HEADER,
        inspection_line(zip_code="11201", boro="Brooklyn", score="27", critical="Not Applicable") + "\r",
    ]


def write_tables(spark, folder: str) -> str:
    """Write the odd complaint and inspection lines and a small ZIP lookup as Parquet."""
    from tests.conftest import LINE_COLUMNS

    c = complaint_values()
    c_rows = [
        (i + 1, f"sr_food_2019_0{1 + i % 3}_000.csv", i + 1, v, dt.datetime(2019, 2 + i % 5, 1, 5, 0))
        for i, v in enumerate(c)
    ]
    spark.createDataFrame(c_rows, LINE_COLUMNS).coalesce(1).write.parquet(f"{folder}/complaint_lines.parquet")
    ins = inspection_values()
    i_rows = [(i + 1, "restaurant_inspections_000.csv", i + 1, v, dt.datetime(2024, 1, 3, 6, 0)) for i, v in enumerate(ins)]
    spark.createDataFrame(i_rows, LINE_COLUMNS).coalesce(1).write.parquet(f"{folder}/inspection_lines.parquet")
    areas = [(10001, "Manhattan", "Alpha"), (10036, "Manhattan", "Beta"), (11201, "Brooklyn", "Gamma")]
    spark.createDataFrame(areas, "zip int, borough string, area_name string").write.parquet(f"{folder}/zip_areas.parquet")
    return folder
