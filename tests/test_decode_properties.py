"""Random payloads decode in Spark exactly as the standard-library reference decodes them."""

import base64
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightledger.functions.payload import with_decoded_payload
from reference_model import decode

KINDS = st.sampled_from(["li_code", "flight_id", "import_id", "Li_code", "IMPORT_ID", "other", ""])
IDS = st.one_of(
    st.text(max_size=12),
    st.from_regex(r"-?[0-9]{1,25}", fullmatch=True),
    st.integers(-10, 10**12),
    st.none(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.lists(st.integers(), max_size=2),
)


@st.composite
def payloads(draw):
    # Made-up request payloads, valid and broken, as a stream might deliver them.
    obj = {}
    if draw(st.booleans()):
        obj["processing_id_type"] = draw(st.one_of(KINDS, st.integers(), st.none()))
    if draw(st.booleans()):
        obj["processing_id"] = draw(IDS)
    if draw(st.booleans()):
        obj[draw(st.text(min_size=1, max_size=5))] = draw(st.text(max_size=20))
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    mutation = draw(st.sampled_from(["none", "trailing", "truncate", "array", "spaces"]))
    if mutation == "trailing":
        text += draw(st.sampled_from([" ", "\n", " x", "}", "{}"]))
    elif mutation == "truncate" and text:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif mutation == "array":
        text = f"[{text}]"
    elif mutation == "spaces":
        text = f"  {text}\t"
    raw = text.encode("utf-8")
    if draw(st.booleans()) and draw(st.booleans()):
        raw = raw + bytes([draw(st.integers(0x80, 0xFF))])
    data = base64.b64encode(raw).decode("ascii")
    edit = draw(st.sampled_from(["none", "unpad", "blank", "newline", "stray", "cut"]))
    if edit == "unpad":
        data = data.rstrip("=")
    elif edit == "blank" and data:
        i = draw(st.integers(0, len(data)))
        data = data[:i] + " " + data[i:]
    elif edit == "newline":
        data += "\n"
    elif edit == "stray":
        data += draw(st.sampled_from(["*", "-", "_", "="]))
    elif edit == "cut" and data:
        data = data[: draw(st.integers(0, len(data) - 1))]
    return data


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_random_payloads_match_reference(spark, datas):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(datas)], "i int, data string")
    got = {r["i"]: (r["processing_id_type"], r["processing_id"], r["reject_reason"]) for r in with_decoded_payload(df).collect()}
    for i, d in enumerate(datas):
        assert got[i] == decode(d), d
