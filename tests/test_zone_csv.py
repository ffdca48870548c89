"""The zone lookup CSV reader on a hand-written file with awkward fields."""

from __future__ import annotations

import os

from tripkit.sources.zones import load_zones, read_zone_csv

# Invented zone names, made up for the test.
CSV = """LocationID,Borough,Zone,service_zone
1,Southbank,"Ferry Landing, North",Airports
2,N/A,"The ""Old"" Quarter",Core Zone
3,Eastmoor,  Mill Yards ,n/a
4,NA,Café Row,
5,Westfield,N/A,Core Zone
5,Westfield,N/A,Core Zone
6,Isleford,n/a ,NULL
7,Unknown,#N/A,nan
8,Riverside,None, N/A
"""


def test_zone_csv_tokens_quotes_and_types(spark, tmp_path):
    path = os.path.join(str(tmp_path), "taxi_zone_lookup.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(CSV)
    zones = read_zone_csv(spark, path)
    assert dict(zones.dtypes) == {
        "LocationID": "bigint",
        "Borough": "string",
        "Zone": "string",
        "service_zone": "string",
    }
    rows = sorted(tuple(r) for r in zones.collect())
    assert rows == [
        (1, "Southbank", "Ferry Landing, North", "Airports"),
        (2, None, 'The "Old" Quarter', "Core Zone"),
        (3, "Eastmoor", "  Mill Yards ", None),
        (4, None, "Café Row", None),
        (5, "Westfield", None, "Core Zone"),
        (5, "Westfield", None, "Core Zone"),
        (6, "Isleford", "n/a ", None),
        (7, "Unknown", None, None),
        (8, "Riverside", None, " N/A"),
    ]
    first = sorted(tuple(r) for r in load_zones(spark, path, "zones_csv_t", os.path.join(str(tmp_path), "z")).collect())
    again = sorted(tuple(r) for r in load_zones(spark, path, "zones_csv_t", os.path.join(str(tmp_path), "z")).collect())
    assert first == again == rows
