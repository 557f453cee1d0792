"""Judging, scoring and routing of JSON messages."""

import json

from thermoguard.operators import messages as MSG
from thermoguard.operators.model import FEATURE_TERMS, LinearModel

# A model whose margin is the temperature: normal when temp > 0.
SIGN_OF_TEMP = LinearModel(
    centers={t: 0.0 for t in FEATURE_TERMS},
    scales={t: 1.0 for t in FEATURE_TERMS},
    coefficients={"temp": 1.0, "out/in": 0.0, "category": 0.0},
    intercept=0.0,
    model_id="sign",
)

# Payloads made up for this test, one per case the router must handle.
CASES = [
    (b'{"id": "a", "temp": 0.5, "out/in": "In", "category": 3, "label": 1}', None, "iot_normal"),
    (b'{"id": "b", "temp": -1.25, "out/in": "Out", "category": 1, "label": 0}', None, "iot_anormal"),
    (b'{"temp": "0.75", "out/in": "Out", "category": "3.0"}', None, "iot_normal"),
    (b'{"temp": 0.1, "out/in": "In", "category": 3, "prediction": "Anomalik", "extra": {"k": [1, 2]}}', None, "iot_normal"),
    (b'{"temp": 0.5, "category": 3}', "missing_field", "reject"),
    (b'{"temp": 0.5, "out/in": "in", "category": 3}', "invalid_value", "reject"),
    (b'{"temp": null, "out/in": "In", "category": 3}', "invalid_value", "reject"),
    (b'{"temp": NaN, "out/in": "In", "category": 3}', "invalid_value", "reject"),
    (b'{"temp": "warm", "out/in": "In", "category": 3}', "invalid_value", "reject"),
    (b'{"temp": 0.5, "out/in": "In", "category": Infinity}', "invalid_value", "reject"),
    (b"not json at all", "malformed", "reject"),
    (b"[1, 2, 3]", "malformed", "reject"),
    (b"\xff\xfe{}", "malformed", "reject"),
    (None, "malformed", "reject"),
]


def frame(spark):
    return spark.createDataFrame(
        [(i, p) for i, (p, _, _) in enumerate(CASES)], "msg_offset long, payload binary"
    )


def test_reasons_and_routes(spark):
    got = {r["msg_offset"]: r for r in MSG.routed(frame(spark), SIGN_OF_TEMP).collect()}
    assert len(got) == len(CASES)
    for i, (payload, reason, route) in enumerate(CASES):
        assert got[i]["reason"] == reason, payload
        assert got[i]["route"] == route, payload


def test_routed_payload_keeps_keys_and_sets_prediction(spark):
    got = {r["msg_offset"]: r for r in MSG.routed(frame(spark), SIGN_OF_TEMP).collect()}
    for i, (payload, reason, _) in enumerate(CASES):
        if reason is not None:
            continue
        sent = json.loads(payload)
        back = json.loads(got[i]["payload"])
        want = "Normal" if float(sent["temp"]) > 0 else "Anomalik"
        assert back.pop("prediction") == want == got[i]["prediction"]
        sent.pop("prediction", None)
        assert back == sent


def test_rejects_keep_their_text(spark):
    got = {r["msg_offset"]: r for r in MSG.rejects(frame(spark)).collect()}
    assert sorted(got) == [i for i, c in enumerate(CASES) if c[1] is not None]
    assert got[10]["payload"] == "not json at all"
    assert got[13]["payload"] is None


def test_decoded_fields_coerce_text_numbers(spark):
    got = {r["msg_offset"]: r for r in MSG.decoded_fields(frame(spark)).collect()}
    assert got[2]["temp"] == 0.75 and got[2]["category"] == 3.0
    assert got[0]["label"] == 1 and got[0]["id"] == "a"
    assert got[10]["is_object"] is False
