"""Birthplace splitting, checked against plain Python on whole columns."""

from pyspark.sql import functions as F

from tidemark.functions.places import city, region, region_with_overrides
from tidemark.plans import awards


def python_parts(place):
    if place is None:
        return None, None, None
    pieces = place.split(",")
    c = pieces[0].strip(" ")
    st = pieces[1].strip(" ") if len(pieces) > 1 else None
    if place == "New York City":
        st = "NY"
    return c, st, None if st is None else st.upper()


def test_edge_cases(spark):
    places = ["Albany, Ny", "New York City", "Lisbon", "Leeds, Yorkshire, England", None, "",
              " Zürich ,  Zürich-Land", "Paris,", ",x", "São Paulo, são paulo"]
    df = spark.createDataFrame([(p,) for p in places], "p string")
    rows = df.select(
        city(F.col("p")).alias("c"),
        region_with_overrides(F.col("p")).alias("st"),
        F.upper(region_with_overrides(F.col("p"))).alias("ste"),
    ).collect()
    assert [(r.c, r.st, r.ste) for r in rows] == [python_parts(p) for p in places]
    assert [r.r for r in df.select(region(F.col("p")).alias("r")).collect()][:4] == [
        "Ny", None, None, "Yorkshire"
    ]


def test_whole_column_matches_python(spark, odd):
    for r in awards.place_cleanup(spark, odd).collect():
        assert (r.city, r.ST, r.STE) == python_parts(r.birthplace), r.birthplace


def test_places_without_region(spark, odd):
    rows = awards.places_without_region(spark, odd).collect()
    assert len(rows) == len({(r.birthplace, r.city) for r in rows})
    for r in rows:
        assert r.birthplace is None or "," not in r.birthplace
