"""Ingestion jobs against plain-Python readings of the same raw log."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rivulet.plans import ingest
from rivulet.sources.protobuf import trade_message_class
from tests.compare import assert_same_rows, rows_of


def raw(base, topic=None, dedupe=True):
    rows = pq.read_table(f"{base}/raw_records.parquet").to_pylist()
    out, seen = [], set()
    for r in sorted(rows, key=lambda r: r["seq"]):
        if topic is not None and r["topic"] != topic:
            continue
        if dedupe:
            if r["seq"] in seen:
                continue
            seen.add(r["seq"])
        out.append(r)
    return out


def text(b):
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def obj(b):
    s = text(b)
    if s is None:
        return None
    try:
        o = json.loads(s)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def as_int(v, bits=32):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str):
        try:
            return as_int(int(v.strip()), bits)
        except ValueError:
            return None
    return None


def as_str(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def parse_time(s):
    if not isinstance(s, str) or len(s) != 19:
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def get(o, *path):
    for p in path:
        if not isinstance(o, dict):
            return None
        o = o.get(p)
    return o


def activity(base):
    out = []
    for r in raw(base, "user-activity"):
        o = obj(r["value"])
        if o is None:
            continue
        t = parse_time(o.get("event_time"))
        if t is None:
            continue
        out.append((r["seq"], as_str(o.get("first_name")), as_str(o.get("last_name")),
                    as_str(o.get("activity")), ("ts", t.isoformat()), as_int(o.get("steps"))))
    return out


@pytest.fixture(params=["medium", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_activity_registration(spark, base):
    assert_same_rows(rows_of(ingest.activity_stream_registration(spark, base)), activity(base))
    assert spark.table("user_activity").count() == len(activity(base))


def test_activity_aggregates(spark, base):
    acts = activity(base)
    groups, by_last = defaultdict(list), defaultdict(list)
    for seq, f, l, a, _, steps in acts:
        groups[(f, l, a)].append(steps)
        by_last[l].append(steps)
    total = lambda xs: None if all(x is None for x in xs) else sum(x for x in xs if x is not None)
    assert_same_rows(rows_of(ingest.activity_leaders(spark, base)),
                     [(*k, total(v)) for k, v in groups.items()])
    assert_same_rows(rows_of(ingest.activity_steps_by_last_name(spark, base)),
                     [(k, total(v)) for k, v in by_last.items()])
    running, pushes = {}, []
    for seq, f, l, a, _, steps in sorted(acts):
        cur = running.get((f, l, a))
        if steps is not None:
            cur = steps if cur is None else cur + steps
        running[(f, l, a)] = cur
        if cur is not None and cur > 1000:
            pushes.append((seq, l, a, cur))
    assert_same_rows(rows_of(ingest.activity_push_updates(spark, base)), pushes)
    wanted = sorted(acts)[0][2]
    assert_same_rows(rows_of(ingest.activity_pull_lookup(spark, base)),
                     [(*k, total(v)) for k, v in groups.items() if k[1] == wanted and wanted is not None])


def test_text_topics(spark, base):
    exp = [(r["seq"], ("ts", r["ts"].replace(tzinfo=None).isoformat()),
            None if r["value"] is None else r["value"].decode("utf-8").upper())
           for r in raw(base, "chatter")]
    assert_same_rows(rows_of(ingest.yelling_text(spark, base)), exp)
    totals = defaultdict(float)
    for r in raw(base, "poker-scores"):
        k, v = text(r["key"]), text(r["value"])
        try:
            score = float(v)
        except (TypeError, ValueError):
            continue
        if k is not None and not math.isnan(score):
            totals[k] += score
    assert_same_rows(rows_of(ingest.poker_score_totals(spark, base)), list(totals.items()))


def test_money_topics(spark, base):
    rates = {"EURO": 1.05272, "GBP": 1.22627, "JPY": 0.00726015, "CAD": 0.733456, "MXN": 0.05, "USD": 1.0}
    exp = []
    for r in raw(base, "fx-payments"):
        o = obj(r["value"])
        if o is None or o.get("currency") not in rates or not isinstance(o.get("amount"), (int, float)):
            continue
        exp.append((r["seq"], float(o["amount"]), o["currency"], o["amount"] * rates[o["currency"]], "USD"))
    assert_same_rows(rows_of(ingest.fx_payment_conversion(spark, base)), exp)
    from decimal import ROUND_HALF_EVEN, Decimal
    exp = []
    for r in raw(base, "beer-purchases"):
        o = obj(r["value"])
        if o is None or o.get("currency") not in ("EURO", "POUND", "DOLLAR"):
            continue
        total = o.get("totalSale")
        if o["currency"] == "DOLLAR":
            out, route = total, "domestic"
        else:
            q = total / {"EURO": 1.1, "POUND": 1.31}[o["currency"]]
            out = float(Decimal(q).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
            route = "international"
        exp.append((r["seq"], None if out is None else float(out), as_int(o.get("numberCases")),
                    as_str(o.get("beerType")), "DOLLAR", route))
    assert_same_rows(rows_of(ingest.beer_sales_currency_routing(spark, base)), exp, rel=0, abs_=0)


def test_nested_and_union_topics(spark, base):
    exp = []
    for r in raw(base, "school-events"):
        o = obj(r["value"])
        if o is None:
            continue
        sug = get(o, "event", "class", "professor", "other_classes")
        sug = tuple(as_str(x) for x in sug) if isinstance(sug, list) else None
        exp.append((r["seq"], as_int(get(o, "event", "student", "id"), 64),
                    as_str(get(o, "event", "student", "email")), sug, sug[0] if sug else None))
    assert_same_rows(rows_of(ingest.school_event_fields(spark, base)), exp)

    exp = []
    for r in raw(base, "user-events"):
        o = obj(r["value"])
        if o is None:
            continue
        m = next((n for n in ("purchase_event", "login_event", "search_event")
                  if isinstance(o.get(n), dict)), None)
        e = o.get(m) if m else {}
        item = e.get("purchased_item") if m == "purchase_event" else e.get("searched_item") if m == "search_event" else None
        amount = e.get("amount") if m == "purchase_event" else None
        ms = e.get("login_time") if m == "login_event" else e.get("timestamp") if m else None
        exp.append((r["seq"], m.replace("_event", "") if m else None, as_str(e.get("user_id")) if m else None,
                    as_str(item), None if amount is None else float(amount), as_int(ms, 64)))
    assert_same_rows(rows_of(ingest.user_event_dispatch(spark, base)), exp)

    exp = []
    loc = {"truck": "warehouse_id", "plane": "airport_code", "delivery": "customer_id"}
    for r in raw(base, "transport-events"):
        o = obj(r["value"])
        if o is None:
            continue
        m = next((n for n in ("truck", "plane", "delivery") if isinstance(o.get(n), dict)), None)
        e = o.get(m) if m else {}
        exp.append((r["seq"], m, as_str(e.get("id")), as_str(e.get("package_id")),
                    as_str(e.get(loc[m])) if m else None, as_int(e.get("time"), 64)))
    assert_same_rows(rows_of(ingest.transport_event_dispatch(spark, base)), exp)


def version_of(r):
    for h in r["headers"] or []:
        if h["key"] == "schema_version":
            return as_int(text(h["value"]))
    return None


def test_hero_topics(spark, base):
    exp, audit = [], Counter()
    required = {1: ["name", "real_name"], 2: ["name"], 3: ["name", "nemeses"], 4: ["name"]}
    for r in raw(base, "heroes"):
        o = obj(r["value"])
        if o is None:
            continue
        for reader, fields in required.items():
            for f in fields:
                if o.get(f) is None:
                    audit[(reader, version_of(r), f)] += 1
        if o.get("name") is None:
            continue
        exp.append((r["seq"], version_of(r), as_str(o["name"]), tuple(o.get("nemeses") or ()),
                    as_int(o.get("yearPublished")) if o.get("yearPublished") is not None else 0,
                    as_str(o.get("realName")) if o.get("realName") is not None else "unknown",
                    tuple(o.get("partners") or ())))
    assert_same_rows(rows_of(ingest.hero_schema_evolution_read(spark, base)), exp)
    assert_same_rows(rows_of(ingest.hero_schema_compat_audit(spark, base)),
                     [(*k, n) for k, n in audit.items()])


def test_quote_feed(spark, base):
    exp, kinds, counts = [], defaultdict(set), Counter()
    for r in raw(base, "quote-feed"):
        o = obj(r["value"])
        arr = get(o, "quoteResponse", "result")
        if not isinstance(arr, list):
            continue
        for i, q in enumerate(arr, start=1):
            if not isinstance(q, dict):
                continue
            num = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            exp.append((r["seq"], i, as_str(q.get("displayName")), as_str(q.get("symbol")),
                        num(q.get("bid")), num(q.get("ask"))))
            for k, v in q.items():
                kinds[k]
                if v is None:
                    continue
                counts[k] += 1
                if isinstance(v, bool):
                    kinds[k].add("boolean")
                elif isinstance(v, int):
                    kinds[k].add("int" if -(1 << 31) <= v < (1 << 31) else "bigint")
                elif isinstance(v, float):
                    kinds[k].add("frac")
                elif isinstance(v, str):
                    kinds[k].add("string")
                elif isinstance(v, dict):
                    kinds[k].add("struct")
                else:
                    kinds[k].add("other")
    assert_same_rows(rows_of(ingest.quote_feed_ingest(spark, base)), exp)

    def widen(ks):
        if not ks:
            return "binary"
        for name, allowed in [("int", {"int"}), ("bigint", {"int", "bigint"}),
                              ("double", {"int", "bigint", "frac"}), ("boolean", {"boolean"}),
                              ("string", {"string"}), ("struct", {"struct"})]:
            if ks <= allowed:
                return name
        return "string"
    assert_same_rows(rows_of(ingest.quote_feed_schema_inference(spark, base)),
                     [(k, widen(v), counts[k]) for k, v in kinds.items()])


def test_dead_letters_and_observation(spark, base):
    exp = []
    for r in raw(base):
        if r["topic"] not in ingest.JSON_TOPICS or r["value"] is None:
            continue
        s = text(r["value"])
        if s is None:
            exp.append((r["seq"], r["topic"], "encoding"))
            continue
        try:
            json.loads(s)
        except ValueError:
            exp.append((r["seq"], r["topic"], "syntax"))
    assert_same_rows(rows_of(ingest.raw_json_dead_letter(spark, base)), exp)
    stats = defaultdict(lambda: [0, 0, 0])
    for r in raw(base, dedupe=False):
        s = stats[r["topic"]]
        s[0] += 1
        if r["value"] is None:
            s[1] += 1
        else:
            s[2] += len(r["value"])
    assert_same_rows(rows_of(ingest.raw_record_observation(spark, base)),
                     [(k, *v) for k, v in stats.items()])


def test_protobuf_topics(spark, base):
    cls = trade_message_class()
    exp, js = [], []
    for r in raw(base, "stock-trades-pb"):
        if r["value"] is None:
            exp.append((r["seq"], None, None, None, None, None))
            js.append((r["seq"], text(r["key"]), ("ts", r["ts"].replace(tzinfo=None).isoformat()), None))
            continue
        m = cls()
        try:
            m.ParseFromString(r["value"])
        except Exception:
            continue
        exp.append((r["seq"], m.symbol, m.share_price, m.number_shares, m.isPurchase, m.timestamp))
        js.append((r["seq"], text(r["key"]), ("ts", r["ts"].replace(tzinfo=None).isoformat()),
                   {"symbol": m.symbol, "share_price": m.share_price, "number_shares": m.number_shares,
                    "is_purchase": m.isPurchase, "timestamp": m.timestamp}))
    assert_same_rows(rows_of(ingest.trade_protobuf_decode(spark, base)), exp)
    got = [(s, k, t, None if v is None else json.loads(v))
           for s, k, t, v in rows_of(ingest.trade_protobuf_to_json(spark, base))]
    norm = lambda rows: [(s, k, t, None if v is None else tuple(sorted(v.items()))) for s, k, t, v in rows]
    assert_same_rows(norm(got), norm(js))


def test_protobuf_round_trip(spark):
    from pyspark.sql import functions as F

    from rivulet.sources.protobuf import decode_trade, encode_trade
    df = spark.createDataFrame([("ABC", 12.5, 100, True, 1772431273415), ("", 0.0, 0, False, 0),
                                ("N", float("nan"), 1, True, (1 << 53) + 1), (None, None, None, None, None)],
                               "symbol string, share_price double, number_shares int, "
                               "is_purchase boolean, timestamp_ms bigint")
    enc = df.select(encode_trade("symbol", "share_price", "number_shares", "is_purchase",
                                 "timestamp_ms").alias("b"))
    dec = enc.select(decode_trade("b").alias("t")).select("t.*").collect()
    assert [tuple(r)[1:] for r in dec if r.symbol != "N"] == [("ABC", 12.5, 100, True, 1772431273415),
                                                              ("", 0.0, 0, False, 0), (None,) * 5]
    # neither a NaN price nor a time beyond the precision of a double changes beside nulls
    assert str(dec[2].share_price) == "nan" and dec[2].timestamp_ms == (1 << 53) + 1
    truncated = spark.createDataFrame([(bytearray(b"\n\x05AB"),)], "b binary")
    assert truncated.select(decode_trade("b").alias("t")).first().t.ok is False


def test_numbers_written_with_a_fraction_are_double(spark, tmp_path):
    # a made-up feed response
    body = b'{"quoteResponse": {"result": [{"a": 10.0, "b": 3, "c": 1e2}, {"a": 20, "b": null}]}}'
    schema = "seq long, topic string, log_partition int, ts timestamp, key binary, value binary"
    (spark.createDataFrame([(1, "quote-feed", 0, None, None, bytearray(body))], schema)
     .write.parquet(f"{tmp_path}/raw_records.parquet"))
    assert {tuple(r) for r in ingest.quote_feed_schema_inference(spark, str(tmp_path)).collect()} == {
        ("a", "double", 2), ("b", "int", 1), ("c", "double", 1)}


def test_json_is_one_complete_value(spark):
    # made-up payloads, some deliberately broken
    good = ['{"a":1}', ' [1, 2] ', '"x"', "12", "null", '{"a":1,"a":2}']
    bad = ['{"a":1} trailing', '{"a":1}{"b":2}', "[1] ]", "123 456", "1,2", '"a":1', "{", ""]
    from rivulet.sources.payloads import json_failure_reason
    df = spark.createDataFrame([(t, t.encode()) for t in good + bad], "t string, v binary")
    found = {r.t: r.reason for r in df.select("t", json_failure_reason("v").alias("reason")).collect()}
    assert found == {t: None for t in good} | {t: "syntax" for t in bad}


def test_scores_are_decimal_text(spark):
    rows = [("p", "1.5"), ("p", " -2e1 "), ("p", "NaN"), ("p", "1.5d"), ("p", "0x1p3"), ("p", "Infinity"), ("q", "x")]
    df = spark.createDataFrame([(k.encode(), v.encode()) for k, v in rows], "key binary, value binary")
    assert [tuple(r) for r in ingest.score_totals(df).collect()] == [("p", -18.5)]


def test_streams_read_tables_stored_as_folders(spark, small):
    import uuid

    from rivulet.session import checkpoint_root
    from rivulet.sources.tables import read_table
    from rivulet.streaming.io import read_stream, run_to_end
    base = f"{checkpoint_root(spark)}/folders-{uuid.uuid4().hex}"
    table = read_table(spark, small, "page_views")
    table.repartition(3).write.parquet(f"{base}/page_views.parquet")
    run_to_end(read_stream(spark, base, "page_views").writeStream.format("parquet").option("path", f"{base}/copy"), f"{base}/state")
    assert spark.read.parquet(f"{base}/copy").count() == table.count()
