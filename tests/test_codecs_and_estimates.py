"""Request encoding laws, approximate statistics within their bounds, and load jobs."""

import base64
import json
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightledger import jobs
from flightledger.functions.payload import with_decoded_payload
from flightledger.operators import attribution, triggers
from flightledger.sources import loaders, schemas
from flightledger.sources.tables import load_inputs, read_table
from oracle import assert_same, data_dir, duck
from reference_model import decode


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def _reference_payload(kind, pid):
    body = json.dumps({"processing_id_type": kind, "processing_id": pid}, ensure_ascii=False, separators=(",", ":"))
    return base64.b64encode(body.encode("utf-8")).decode("ascii")


def test_backfill_requests_decode_back_to_their_keys(spark, root):
    for df, kind in [
        (triggers.backfill_line_item_triggers(read_table(spark, root, "placement_maps")), "li_code"),
        (triggers.backfill_import_triggers(read_table(spark, root, "import_metadata")), "import_id"),
    ]:
        got = df.collect()
        assert len(got) == len({r["partition_key"] for r in got})
        for r in got:
            assert r["data"] == _reference_payload(kind, r["partition_key"])
            assert decode(r["data"]) == (kind, r["partition_key"], None)
        back = with_decoded_payload(df, "data").collect()
        assert all(b["reject_reason"] is None and b["processing_id"] == b["partition_key"] for b in back)


def test_encoding_escapes_only_what_json_requires(spark):
    # Made-up codes with quotes, backslashes, control and non-ASCII characters.
    codes = ['LI-"1"', "LI-\\2", "LI-\n3", "LI-é4", "LI-\u00015", "LI-" + "x" * 200]
    maps = spark.createDataFrame([(c,) for c in codes], "li_code string")
    for r in triggers.backfill_line_item_triggers(maps).collect():
        assert r["data"] == _reference_payload("li_code", r["partition_key"])


def test_made_up_payloads_decode_like_the_reference(spark):
    good = {"processing_id_type": "li_code", "processing_id": "LI-1"}
    texts = [
        json.dumps(good), json.dumps(good) + " trailing", '{"processing_id_type":"li_code","processing_id":"A","processing_id":"B"}',
        '{"processing_id_type":"flight_id","processing_id":7}', '{"processing_id_type":"IMPORT_ID","processing_id":"1"}',
        '{"processing_id_type":"import_id","processing_id":"1.5"}', '{"processing_id_type":"import_id","processing_id":"-42"}',
        '{"processing_id_type":null,"processing_id":"1"}', '{"processing_id":"1"}', '[1,2]', '"text"', "",
        ' \n{"processing_id_type" : "flight_id", "processing_id" : "9", "extra": {"deep": [1, 2, 3]}}\t',
    ]
    datas = [base64.b64encode(t.encode()).decode() for t in texts]
    datas += [datas[0].rstrip("="), datas[0].rstrip("=") + "\n", datas[6] + "\n",
              base64.b64encode(b'{"processing_id_type":"import_id","processing_id":"12\\n"}').decode(),
              datas[0][:10] + " " + datas[0][10:], datas[0] + "\n", "!!!", None,
              base64.b64encode(b"\xff\xfe{}").decode(), datas[0][:-1]]
    df = spark.createDataFrame([(d,) for d in datas], "data string")
    got = [(r["processing_id_type"], r["processing_id"], r["reject_reason"]) for r in with_decoded_payload(df).collect()]
    assert got == [decode(d) for d in datas]


def test_approximate_placements_within_bounds(spark, root):
    inputs = load_inputs(spark, root)
    est = {r["flight_id"]: r["approx_placements"] for r in jobs.approx_placements_per_flight(spark, root).collect()}
    con = duck(root)
    exact = dict(con.sql(f"""
        WITH m AS ({attribution.matches_sql(attribution.CURRENT_FACTS_SQL)})
        SELECT substr(li_code, 4), count(DISTINCT placement_id) FROM m x
        WHERE NOT EXISTS (SELECT 1 FROM alignment_conflicts c WHERE c.li_code = x.li_code
                          AND x.date BETWEEN c.date_start AND c.date_end)
        GROUP BY 1""").fetchall())
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert est[f] == n if n < 100 else abs(est[f] - n) <= 0.05 * n
    assert inputs is not None


def test_approximate_quantiles_within_rank_bounds(spark, root):
    con = duck(root)
    daily = {}
    for f, v in con.sql(f"""SELECT flight_id, sum(impressions) FROM ({attribution.EXPECTED_DELIVERY_SQL}) x
                            GROUP BY flight_id, date HAVING sum(impressions) IS NOT NULL""").fetchall():
        daily.setdefault(f, []).append(v)
    got = {r["flight_id"]: r for r in jobs.approx_daily_impression_quantiles(spark, root).collect()}
    assert set(got) == set(daily)
    for f, values in daily.items():
        values.sort()
        n = len(values)
        assert got[f]["n_days"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[f][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


LOADS = {
    "placement_maps": (
        loaders.load_placement_maps,
        """WITH c AS (SELECT * FROM placement_maps WHERE li_code IS NOT NULL AND creative_rtb_id IS NOT NULL
               AND date_start IS NOT NULL AND date_end IS NOT NULL AND vendor IS NOT NULL AND vendor_id IS NOT NULL),
           v AS (SELECT DISTINCT * FROM c)
           SELECT * FROM v WHERE (li_code, creative_rtb_id, date_start, date_end, vendor, vendor_id) IN (
             SELECT (li_code, creative_rtb_id, date_start, date_end, vendor, vendor_id) FROM v GROUP BY ALL HAVING count(*) = 1)""",
    ),
    "delivery_report": (
        loaders.load_delivery_report,
        """WITH v AS (SELECT DISTINCT * FROM delivery_report WHERE date IS NOT NULL AND flight_id IS NOT NULL),
           k AS (SELECT date, flight_id, time_zone, provider, creative_id FROM v GROUP BY ALL HAVING count(*) = 1)
           SELECT v.* FROM v JOIN k ON v.date = k.date AND v.flight_id = k.flight_id
             AND v.time_zone IS NOT DISTINCT FROM k.time_zone AND v.provider IS NOT DISTINCT FROM k.provider
             AND v.creative_id IS NOT DISTINCT FROM k.creative_id""",
    ),
    "raw_delivery": (
        loaders.load_current_facts,
        """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, placement_id, campaign_id, date
               ORDER BY import_record_id DESC) AS rn FROM raw_delivery
             WHERE import_record_id IS NOT NULL AND advertiser IS NOT NULL AND advertiser_id IS NOT NULL
               AND campaign IS NOT NULL AND campaign_id IS NOT NULL AND placement_id IS NOT NULL
               AND placement_rate IS NOT NULL AND ad_id IS NOT NULL AND site_keyname IS NOT NULL AND date IS NOT NULL)
           WHERE rn = 1""",
    ),
}


@pytest.mark.parametrize("table", sorted(LOADS))
def test_load_jobs_keep_and_quarantine(spark, root, table):
    load, sql = LOADS[table]
    df = loaders.read_conformed(spark, os.path.join(root, f"{table}.parquet"), table)
    result = load(df)
    assert_same(result.rows, duck(root), sql)
    assert result.rows.count() + result.quarantine.count() <= df.count()


def test_defaults_fill_absent_columns_only(spark, scratch):
    path = os.path.join(scratch, "maps.parquet")
    rows = [("LI-1", 1, None, None, "v", "1", None)]
    cols = "li_code string, creative_rtb_id bigint, date_start date, date_end date, vendor string, vendor_id string, campaign_rtb_id string"
    spark.createDataFrame(rows, cols).write.parquet(path)
    [r] = loaders.read_conformed(spark, path, "placement_maps").collect()
    assert r["is_deleted"] is False
    assert [f.name for f in schemas.PLACEMENT_MAPS.fields] == list(r.asDict())
