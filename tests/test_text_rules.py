"""Placement ids compare as exact text, and codes lose exactly three characters."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightledger.functions.columns import flight_from_code, is_plain_decimal, placement_id_of

NUMS = st.integers(-(10**12), 10**15)
TEXTS = st.one_of(
    NUMS.map(str),
    st.tuples(st.sampled_from(["", "0", "00", "+", "-", " ", "\t"]), NUMS.map(str), st.sampled_from(["", " ", "\n", "\r\n", "x", " "])).map("".join),
    st.text(alphabet="0123456789-+ \n١٢１", max_size=8),
    st.from_regex(r"[0-9]{19,22}", fullmatch=True),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXTS, NUMS), min_size=20, max_size=60))
def test_placement_text_matches_exactly_when_equal(spark, pairs):
    df = spark.createDataFrame(pairs, "vendor_id string, placement_id long")
    out = df.select(
        "vendor_id", "placement_id",
        F.coalesce(placement_id_of(F.col("vendor_id")) == F.col("placement_id"), F.lit(False)).alias("m"),
        placement_id_of(F.col("vendor_id")).alias("p"),
        is_plain_decimal(F.col("vendor_id")).alias("plain"),
    ).collect()
    for r in out:
        assert r["m"] == (r["vendor_id"] == str(r["placement_id"]))
        if r["p"] is not None:
            assert str(r["p"]) == r["vendor_id"]
        assert r["plain"] == (r["vendor_id"].isascii() and r["vendor_id"].isdigit() and (r["vendor_id"] == "0" or not r["vendor_id"].startswith("0")))


def test_flight_is_the_code_without_three_characters(spark):
    # Made-up codes, including short and non-ASCII ones.
    codes = ["LI-1000042", "XX-1000042", "LI-", "LI", "", "Ω-é12", "LI-\U0001f600x"]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string").select(flight_from_code(F.col("c"))).collect()]
    assert got == [c[3:] for c in codes]
