"""Order-event codec, validation and deterministic generation."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoplake.functions import events as ev
from shoplake.plans.events import decoded_events, generate_orders, late_events, payload_key_profile
from shoplake.sources.lake import read_table

UUID = "0f8cd26c-1b30-462c-9405-ace28e97d3be"


def good(**over):
    # A made-up order message for the tests.
    rec = {
        "OrderID": UUID, "CustomerID": UUID, "Status": "Pending", "ProductID": UUID,
        "Category": "Books", "ProductName": "gale", "Brand": "Wisp", "Websites": "Amazon",
        "Location": "Koisport", "Price": 12.5, "Quantity": 2, "OrderDate": "2024-02-03",
        "ShippingAddress": "1 Elm St\nKoisport, WA 00001", "PaymentMethod": "PayPal",
    }
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


def test_decode_tolerates_bad_fields(spark):
    payloads = [
        good(),
        good(Price="12.5"),
        good(Price=..., price=3.0),
        good(Quantity=7, Coupon="X"),
        good(OrderDate="2024-2-3"),
        good()[:60],
        "",
        None,
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset BIGINT, payload STRING")
    rows = {r["msg_offset"]: r for r in ev.decode_orders(df, carry=("msg_offset",)).collect()}
    assert rows[0]["ShippingAddress"] == "1 Elm St\nKoisport, WA 00001"
    assert rows[0]["Price"] == 12.5 and rows[0]["Quantity"] == 2
    assert rows[1]["Price"] is None and rows[1]["Quantity"] == 2
    assert rows[2]["Price"] is None and rows[2]["OrderID"] == UUID
    assert rows[3]["Quantity"] == 7
    assert rows[4]["OrderDate"] is None and rows[4]["Status"] == "Pending"
    for i in (5, 6, 7):
        assert all(rows[i][c] is None for c in ev.ORDER_COLUMNS)


def test_violation_reasons(spark):
    payloads = {
        1: None, 2: "", 3: good()[:50], 4: "[1, 2]", 5: good(Brand=...),
        6: good(Price="9.99"), 7: good(Quantity=2.5), 8: good(OrderDate="03/02/2024"),
        9: good(Status="Lost"), 10: good(Price=500.01), 11: good(OrderID="not-a-uuid"),
        12: good(Coupon="SAVE"), 13: good(OrderID=5),
    }
    df = spark.createDataFrame(list(payloads.items()), "msg_offset BIGINT, payload STRING")
    got = {r["msg_offset"]: r["reason"] for r in ev.with_violation(df).collect()}
    assert got == {
        1: "null_payload", 2: "null_payload", 3: "not_json", 4: "not_json", 5: "missing_field",
        6: "bad_type", 7: "bad_type", 8: "bad_type", 9: "out_of_domain", 10: "out_of_domain",
        11: "out_of_domain", 12: None, 13: "bad_type",
    }


def test_encode_decode_round_trip(spark):
    ids = spark.range(0, 500)
    orders = generate_orders(ids, seed=5)
    encoded = orders.select("id", ev.encode_order().alias("payload"))
    back = ev.decode_orders(encoded, carry=("id",))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orders.collect()))


def test_generation_independent_of_partitioning(spark):
    one = generate_orders(spark.range(0, 2000, numPartitions=1), seed=9).collect()
    many = generate_orders(spark.range(0, 2000, numPartitions=7).repartition(5), seed=9).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    other_seed = generate_orders(spark.range(0, 50), seed=10).collect()
    assert {r["OrderID"] for r in other_seed}.isdisjoint({r["OrderID"] for r in one})


def test_generated_domains(spark):
    df = generate_orders(spark.range(0, 3000), seed=1)
    checked = ev.with_violation(df.select(ev.encode_order().alias("payload")))
    assert checked.where(F.col("reason").isNotNull()).count() == 0
    assert df.select("OrderID").distinct().count() == 3000
    stats = df.agg(F.min("Price"), F.max("Price"), F.min("Quantity"), F.max("Quantity")).first()
    assert 10 <= stats[0] and stats[1] <= 500 and stats[2] == 1 and stats[3] == 5
    cents = df.where(F.round("Price", 2) != F.col("Price")).count()
    assert cents == 0
    counts = [r[1] for r in df.groupBy("Status").count().collect()]
    assert len(counts) == 3 and min(counts) > 850


def test_key_profile_counts_every_message(spark, small_dir):
    events = read_table(spark, small_dir, "order_events")
    prof = payload_key_profile(events)
    assert prof.agg(F.sum("messages")).first()[0] == events.count()


def test_late_events_brute_force(spark, small_dir):
    events = read_table(spark, small_dir, "order_events").select("msg_offset", "msg_ts")
    rows = sorted((r["msg_offset"], r["msg_ts"]) for r in events.collect())
    expected, best = {}, None
    for off, ts in rows:
        if best is not None and (best - ts).total_seconds() > 3600:
            expected[off] = int((best - ts).total_seconds() // 1)
        best = ts if best is None or ts > best else best
    got = {r["msg_offset"]: r["delay_seconds"] for r in late_events(events).collect()}
    assert got == expected


def test_decoded_events_keep_every_message(spark, odd_dir):
    events = read_table(spark, odd_dir, "order_events")
    assert decoded_events(events).count() == events.count()


def test_decoding_is_strict(spark):
    import json

    from shoplake.functions.events import decode_orders, with_key_set, with_violation

    uid = "12345678-90ab-cdef-1234-567890abcdef"
    good = {
        "OrderID": uid, "CustomerID": uid, "Status": "Pending", "ProductID": uid, "Category": "Toys", "ProductName": "x",
        "Brand": "y", "Websites": "w", "Location": "l", "Price": 12.5, "Quantity": 2, "OrderDate": "2025-01-31",
        "ShippingAddress": "a", "PaymentMethod": "p",
    }
    text = json.dumps(good)
    # Made-up payloads, each broken in one way.
    cases = {
        text: None, f" {text}\n": None, text + " tail": "not_json", text + text: "not_json", text + "," + text: "not_json",
        text[:-1]: "not_json", " ": "not_json", "": "null_payload", "[1]": "not_json",
        text + "][" + text: "not_json", text.replace('"', "'"): "not_json", text.replace("12.5", "NaN"): "not_json",
        text + ', {"mark": 1}][': "not_json", text[:-1] + ', "Brand": "z"}': "not_json", "null": "not_json",
        json.dumps(good | {"Brand": 123}): "bad_type", json.dumps(good | {"Price": "NaN"}): "bad_type",
        json.dumps(good | {"Price": "12"}): "bad_type", json.dumps(good | {"Quantity": 2.5}): "bad_type",
        json.dumps(good | {"OrderDate": "2025-01-31\n"}): "bad_type", json.dumps(good | {"OrderID": uid + "\n"}): "out_of_domain",
    }
    df = spark.createDataFrame([(t,) for t in cases], "payload STRING")
    assert {r["payload"]: r["reason"] for r in with_violation(df).collect()} == cases
    rows = {r["payload"]: r for r in decode_orders(df, carry=("payload",)).collect()}
    for payload, reason in cases.items():
        values = rows[payload].asDict()
        values.pop("payload")
        missing = [k for k, v in values.items() if v is None]
        assert len(missing) == {None: 0, "out_of_domain": 0, "bad_type": 1}.get(reason, 14)
    keys = {r[0]: r[1] for r in with_key_set(df).select("payload", "key_set").collect()}
    assert all((keys[t] is None) == (reason in ("not_json", "null_payload")) for t, reason in cases.items())
