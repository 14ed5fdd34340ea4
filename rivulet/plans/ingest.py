"""Ingestion jobs over the undecoded ``raw_records`` log.

Each topic carries its own payload format: plain text, decimal text, JSON
objects (fixed, nested, tagged unions, evolving schemas, feed responses)
or protobuf.  Decoding failures never stop a job: records that cannot be
converted go to a dead-letter frame with their original bytes, headers and
the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import decode_utf8, parse_utc, round_half_even_2, utc_date_of_ts
from rivulet.session import run_folder
from rivulet.sources.outputs import write_outputs
from rivulet.sources.payloads import (JSON_TOPICS, field, header_int, is_object,
                                      json_failure_reason, topic_records, with_json)
from rivulet.sources.protobuf import decode_trade
from rivulet.sources.tables import read_table, records

# Exchange rates to US dollars used by the payment conversion.
FX_RATES_TO_USD = {"EURO": 1.05272, "GBP": 1.22627, "JPY": 0.00726015, "CAD": 0.733456,
                   "MXN": 0.05, "USD": 1.0}
# Divisors turning beer sales into dollars; dollar sales stay as they are.
BEER_RATES = {"EURO": 1.1, "POUND": 1.31}
BEER_CURRENCIES = ["EURO", "POUND", "DOLLAR"]


def _rate_map(rates: dict[str, float]) -> Column:
    pairs = []
    for k, v in rates.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def dead_letters(df: DataFrame, value: str = "value") -> DataFrame:
    """Records whose value cannot be decoded as JSON, with the reason; the
    original bytes and headers travel with them."""
    reason = json_failure_reason(value)
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
              .select("seq", "topic", "reason", "log_partition", "ts", "key", "value", "headers"))


def raw_json_dead_letter(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter rows of the JSON topics, written with their bytes and headers (null values are deletion markers, not errors)."""
    raw = records(read_table(spark, base, "raw_records").where(F.col("topic").isin(*JSON_TOPICS)))
    return write_outputs(dead_letters(raw), run_folder(spark, "dead_letters"), "reason").select("seq", "topic", "reason")


def observe_records(df: DataFrame, name: str = "raw_records_by_topic") -> DataFrame:
    """Pass records on unchanged while Spark collects global totals
    (records, null values, payload bytes) as observed metrics of the query."""
    return df.observe(name, F.count(F.lit(1)).alias("records"),
                      F.count_if(F.col("value").isNull()).alias("null_values"),
                      F.coalesce(F.sum(F.length("value")), F.lit(0)).alias("value_bytes"))


def raw_record_observation(spark: SparkSession, base: str) -> DataFrame:
    """Per-topic totals of the raw log as delivered (repeated rows included)."""
    raw = read_table(spark, base, "raw_records", ["topic", "value"])
    return (raw.groupBy("topic")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count_if(F.col("value").isNull()).alias("null_values"),
                    F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes")))


def yelling_text(spark: SparkSession, base: str) -> DataFrame:
    """Chatter text upper-cased by full Unicode rules; key and time kept."""
    r = topic_records(spark, base, "chatter")
    return r.select("seq", "ts", F.upper(F.col("value").cast("string")).alias("value_upper"))


def poker_score_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total score per player (key text); scores that are not decimal text
    are skipped."""
    return score_totals(topic_records(spark, base, "poker-scores"))


def score_totals(r: DataFrame) -> DataFrame:
    # the cast alone would also take NaN, Infinity, 1.5d and 0x1p3
    text = F.col("value").cast("string")
    score = F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))
    return (r.select(F.col("key").cast("string").alias("player"), score.alias("score"))
             .where(F.col("player").isNotNull() & F.col("score").isNotNull())
             .groupBy("player").agg(F.sum("score").alias("total_score")))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """The user-activity stream declared over JSON with a fixed schema and
    event time parsed from text as UTC; undecodable records are dropped."""
    return activity_rows(topic_records(spark, base, "user-activity"))


def activity_rows(raw: DataFrame) -> DataFrame:
    """Decode user-activity records (batch or streaming): fixed fields of the
    JSON value, event time parsed as UTC, undecodable records dropped."""
    r = with_json(raw)
    event_time = parse_utc(field("doc", "$.event_time", "string"))
    return (r.where("doc_is_object")
             .select("seq",
                     field("doc", "$.first_name", "string").alias("first_name"),
                     field("doc", "$.last_name", "string").alias("last_name"),
                     field("doc", "$.activity", "string").alias("activity"),
                     event_time.alias("event_time"),
                     field("doc", "$.steps", "int").alias("steps"))
             .where(F.col("event_time").isNotNull()))


def activity_stream_registration(spark: SparkSession, base: str,
                                 view_name: str = "user_activity") -> DataFrame:
    """Declare the activity stream and register it under ``view_name``."""
    df = user_activity(spark, base)
    df.createOrReplaceTempView(view_name)
    return df


def leaders(activity: DataFrame) -> DataFrame:
    """Total steps per (first name, last name, activity)."""
    return (activity.groupBy("first_name", "last_name", "activity")
                    .agg(F.sum("steps").cast("bigint").alias("total_steps")))


def activity_leaders(spark: SparkSession, base: str) -> DataFrame:
    return leaders(user_activity(spark, base))


def activity_steps_by_last_name(spark: SparkSession, base: str) -> DataFrame:
    return (user_activity(spark, base).groupBy("last_name")
            .agg(F.sum("steps").cast("bigint").alias("total_steps")))


def activity_push_updates(spark: SparkSession, base: str, above: int = 1000) -> DataFrame:
    """Every update of the leaders table whose new total exceeds ``above``."""
    from rivulet.operators.scans import Running, ordered_scan
    a = user_activity(spark, base)
    scanned = ordered_scan(a, ["first_name", "last_name", "activity"], "seq", null_safe_keys=True,
                           running=[Running("total_steps", "sum", F.col("steps").cast("bigint"))])
    return (scanned.where(F.col("total_steps") > above)
                   .select("seq", "last_name", "activity", "total_steps"))


def activity_pull_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Current leaders rows for one last name: that of the earliest record."""
    a = user_activity(spark, base)
    # the requested name is one value: a scalar subquery, not a join
    wanted = a.agg(F.min_by("last_name", "seq")).scalar()
    return (leaders(a).where(F.col("last_name") == wanted)
                      .select("first_name", "last_name", "activity", "total_steps"))


def beer_sales_currency_routing(spark: SparkSession, base: str) -> DataFrame:
    """Non-dollar sales converted to dollars (rounded half-even to cents)
    and written to the international output; dollar sales to the domestic one."""
    r = with_json(topic_records(spark, base, "beer-purchases"))
    cur = field("doc", "$.currency", "string")
    total = field("doc", "$.totalSale", "double")
    rate = _rate_map(BEER_RATES)[cur]
    d = r.where("doc_is_object").select(
        "seq", cur.alias("cur"), total.alias("total"),
        field("doc", "$.numberCases", "int").alias("number_cases"),
        field("doc", "$.beerType", "string").alias("beer_type"), rate.alias("rate"))
    d = d.where(F.col("cur").isin(*BEER_CURRENCIES))
    domestic = F.col("cur") == F.lit("DOLLAR")
    sales = d.select("seq",
                     F.when(domestic, F.col("total"))
                      .otherwise(round_half_even_2(F.col("total") / F.col("rate"))).alias("total_sale"),
                     "number_cases", "beer_type", F.lit("DOLLAR").alias("currency"),
                     F.when(domestic, F.lit("domestic")).otherwise(F.lit("international")).alias("route"))
    return write_outputs(sales, run_folder(spark, "beer_sales"), "route")


def fx_payment_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Payments converted to US dollars at fixed rates, not rounded."""
    r = with_json(topic_records(spark, base, "fx-payments"))
    cur = field("doc", "$.currency", "string")
    amount = field("doc", "$.amount", "double")
    d = r.where("doc_is_object").select("seq", amount.alias("amount"), cur.alias("currency"),
                                        _rate_map(FX_RATES_TO_USD)[cur].alias("_rate"))
    return (d.where(F.col("amount").isNotNull() & F.col("_rate").isNotNull())
             .select("seq", "amount", "currency", (F.col("amount") * F.col("_rate")).alias("amount_usd"),
                     F.lit("USD").alias("out_currency")))


def school_event_fields(spark: SparkSession, base: str) -> DataFrame:
    """Student id and email and the professor's other classes from nested JSON."""
    r = with_json(topic_records(spark, base, "school-events")).where("doc_is_object")
    suggested = field("doc", "$.event.class.professor.other_classes", "array<string>")
    # a cast would take true for 1
    is_flag = F.schema_of_variant(field("doc", "$.event.student.id", "variant")) == "BOOLEAN"
    student_id = F.when(~is_flag, field("doc", "$.event.student.id", "bigint"))
    return r.select("seq", student_id.alias("student_id"),
                    field("doc", "$.event.student.email", "string").alias("student_email"),
                    suggested.alias("suggested"), F.get(suggested, 0).alias("first_suggested"))


def _first_member(doc: str, names: list[str]) -> Column:
    """Name of the first member holding a JSON object."""
    expr = None
    for n in names:
        cond = is_object(F.try_variant_get(F.col(doc), f"$.{n}", "variant"))
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


def user_event_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """User events, written to an output for each union member: purchase,
    login or search.  Events with no member are quarantined."""
    return write_outputs(user_events(topic_records(spark, base, "user-events")), run_folder(spark, "user_events"), "event_type")


def user_events(raw: DataFrame) -> DataFrame:
    """The fields of user-event records (batch or streaming)."""
    r = with_json(raw).where("doc_is_object")
    member = _first_member("doc", ["purchase_event", "login_event", "search_event"])
    d = r.withColumn("_m", member)

    def pick(purchase, login, search, dtype):
        return (F.when(F.col("_m") == "purchase_event", field("doc", f"$.purchase_event.{purchase}", dtype)
                       if purchase else F.lit(None).cast(dtype))
                 .when(F.col("_m") == "login_event", field("doc", f"$.login_event.{login}", dtype)
                       if login else F.lit(None).cast(dtype))
                 .when(F.col("_m") == "search_event", field("doc", f"$.search_event.{search}", dtype)
                       if search else F.lit(None).cast(dtype)))

    kind = F.regexp_replace(F.col("_m"), "_event$", "")
    return d.select("seq", kind.alias("event_type"),
                    pick("user_id", "user_id", "user_id", "string").alias("user_id"),
                    pick("purchased_item", None, "searched_item", "string").alias("item"),
                    pick("amount", None, None, "double").alias("amount"),
                    pick("timestamp", "login_time", "timestamp", "bigint").alias("event_ms"))


def transport_event_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Transport events in one shape, written to an output each for truck,
    plane and delivery.  Events with no member are quarantined."""
    r = with_json(topic_records(spark, base, "transport-events")).where("doc_is_object")
    d = r.withColumn("_m", _first_member("doc", ["truck", "plane", "delivery"]))
    location = {"truck": "warehouse_id", "plane": "airport_code", "delivery": "customer_id"}

    def member_field(name_of, dtype):
        expr = None
        for m in ["truck", "plane", "delivery"]:
            v = field("doc", f"$.{m}.{name_of(m)}", dtype)
            expr = F.when(F.col("_m") == m, v) if expr is None else expr.when(F.col("_m") == m, v)
        return expr

    events = d.select("seq", F.col("_m").alias("event_type"),
                      member_field(lambda m: "id", "string").alias("vehicle_id"),
                      member_field(lambda m: "package_id", "string").alias("package_id"),
                      member_field(lambda m: location[m], "string").alias("location"),
                      member_field(lambda m: "time", "bigint").alias("event_ms"))
    return write_outputs(events, run_folder(spark, "transport_events"), "event_type")


# Required fields (no default) per hero schema version.
HERO_REQUIRED = {1: ["name", "real_name"], 2: ["name"], 3: ["name", "nemeses"], 4: ["name"]}


def hero_schema_evolution_read(spark: SparkSession, base: str) -> DataFrame:
    """Hero records of four schema versions read with the version-4 schema:
    unknown fields dropped, missing or null ones filled from defaults."""
    r = with_json(topic_records(spark, base, "heroes")).where("doc_is_object")
    empty = F.array().cast("array<string>")
    name = field("doc", "$.name", "string")
    return (r.select("seq", header_int("headers", "schema_version").alias("schema_version"),
                     name.alias("name"),
                     F.coalesce(field("doc", "$.nemeses", "array<string>"), empty).alias("nemeses"),
                     F.coalesce(field("doc", "$.yearPublished", "int"), F.lit(0)).alias("year_published"),
                     F.coalesce(field("doc", "$.realName", "string"), F.lit("unknown")).alias("real_name"),
                     F.coalesce(field("doc", "$.partners", "array<string>"), empty).alias("partners"))
             .where(F.col("name").isNotNull()))


def unreadable_heroes(spark: SparkSession, base: str) -> DataFrame:
    """Hero records the reader schema cannot read (no name, null or bad value)."""
    r = with_json(topic_records(spark, base, "heroes"))
    readable = F.col("doc_is_object") & field("doc", "$.name", "string").isNotNull()
    return r.where(~readable).select("seq", "topic", "ts", "key", "value", "headers")


def hero_schema_compat_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored hero records each reader version cannot read, by writer
    version and missing required field."""
    r = with_json(topic_records(spark, base, "heroes")).where("doc_is_object")
    rules = F.array(*[F.struct(F.lit(v).alias("reader_version"), F.lit(f).alias("missing_field"))
                      for v, fs in HERO_REQUIRED.items() for f in fs])
    d = r.select(header_int("headers", "schema_version").alias("writer_version"), "doc",
                 F.explode(rules).alias("rule"))
    value = F.try_variant_get(F.col("doc"), F.concat(F.lit("$."), F.col("rule.missing_field")), "variant")
    missing = value.isNull() | F.is_variant_null(value)
    return (d.where(missing)
             .groupBy(F.col("rule.reader_version").alias("reader_version"), "writer_version",
                      F.col("rule.missing_field").alias("missing_field"))
             .agg(F.count(F.lit(1)).alias("unreadable_records")))


def quote_elements(spark: SparkSession, base: str) -> DataFrame:
    """One row per JSON object in each feed response's ``/quoteResponse/result``:
    ``q``, and its fields as they are written in ``texts``."""
    r = with_json(topic_records(spark, base, "quote-feed"))
    arr = F.try_variant_get(F.col("doc"), "$.quoteResponse.result", "array<variant>")
    written = F.from_json(decode_utf8("value"), "quoteResponse struct<result: array<map<string, string>>>")
    return (r.select("seq", written["quoteResponse"]["result"].alias("written"), F.posexplode(arr).alias("pos", "q"))
             .where(is_object("q"))
             .select("seq", (F.col("pos") + 1).cast("int").alias("element_index"), "q",
                     F.get("written", F.col("pos")).alias("texts")))


def quote_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Quote records narrowed to display name, symbol, bid and ask."""
    q = quote_elements(spark, base)
    return q.select("seq", "element_index",
                    field("q", "$.displayName", "string").alias("display_name"),
                    field("q", "$.symbol", "string").alias("symbol"),
                    field("q", "$.bid", "double").alias("bid"),
                    field("q", "$.ask", "double").alias("ask"))


def unparsable_responses(spark: SparkSession, base: str) -> DataFrame:
    """Feed responses that are not valid JSON, with the reason (dead letters)."""
    return dead_letters(topic_records(spark, base, "quote-feed"))


def _value_kind(v: Column, text: Column) -> Column:
    """Kind of a JSON value; a number written with a fraction or exponent, such
    as 10.0, is fractional though the parsed value no longer shows it."""
    s = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    integral = s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | s.rlike(r"^DECIMAL\(\d+,0\)$")
    integral = integral & ~F.coalesce(text.rlike("[.eE]"), F.lit(False))
    fits32 = as_long.between(-(1 << 31), (1 << 31) - 1)
    return (F.when(F.is_variant_null(v), F.lit("null"))
             .when(integral & F.coalesce(fits32, F.lit(False)), F.lit("int"))
             .when(integral, F.lit("bigint"))
             .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT", "TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("frac"))
             .when(s == "BOOLEAN", F.lit("boolean"))
             .when(s == "STRING", F.lit("string"))
             .when(s.startswith("OBJECT"), F.lit("struct"))
             .otherwise(F.lit("other")))


def quote_feed_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    """One widened type per top-level field across all quote elements."""
    q = quote_elements(spark, base)
    kv = q.select("texts", F.explode(F.try_variant_get(F.col("q"), "$", "map<string,variant>")).alias("field", "v"))
    kinds = kv.select("field", _value_kind(F.col("v"), F.try_element_at("texts", F.col("field"))).alias("kind"))
    g = kinds.groupBy("field").agg(
        F.count_if(F.col("kind") != "null").alias("non_null"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))
    k = F.col("kinds")
    only = lambda *names: F.forall(k, lambda x: x.isin(*names))
    dtype = (F.when(F.size(k) == 0, F.lit("binary"))
              .when(only("int"), F.lit("int"))
              .when(only("int", "bigint"), F.lit("bigint"))
              .when(only("int", "bigint", "frac"), F.lit("double"))
              .when(only("boolean"), F.lit("boolean"))
              .when(only("string"), F.lit("string"))
              .when(only("struct"), F.lit("struct"))
              .otherwise(F.lit("string")))
    return g.select("field", dtype.alias("data_type"), "non_null")


def decoded_trades(spark: SparkSession, base: str) -> DataFrame:
    r = topic_records(spark, base, "stock-trades-pb")
    return r.select("seq", "key", "ts", "value", decode_trade("value").alias("t"))


def trade_protobuf_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed trade rows from protobuf payloads; malformed messages are dropped."""
    d = decoded_trades(spark, base)
    return d.where("t.ok").select("seq", "t.symbol", "t.share_price", "t.number_shares",
                                  "t.is_purchase", "t.timestamp_ms")


def malformed_trades(spark: SparkSession, base: str) -> DataFrame:
    """Dead letters of the protobuf trade topic."""
    d = decoded_trades(spark, base)
    return d.where(~F.col("t.ok")).select("seq", "key", "ts", "value",
                                          F.lit("malformed protobuf").alias("reason"))


def trade_protobuf_to_json(spark: SparkSession, base: str) -> DataFrame:
    """The protobuf trade stream rewritten with JSON values."""
    d = decoded_trades(spark, base).where("t.ok")
    body = F.struct(F.col("t.symbol").alias("symbol"), F.col("t.share_price").alias("share_price"),
                    F.col("t.number_shares").alias("number_shares"),
                    F.col("t.is_purchase").alias("is_purchase"),
                    F.col("t.timestamp_ms").alias("timestamp"))
    return d.select("seq", decode_utf8("key").alias("key"), "ts",
                    F.when(F.col("value").isNotNull(), F.to_json(body)).alias("value_json"))


def landed_or_not(raw: DataFrame) -> DataFrame:
    """Raw records with ``landing_day`` and the ``reason`` why the jobs of their
    topic cannot use them; null for those that they can, and for deletion markers."""
    topic = F.col("topic")
    r = with_json(raw.withColumn("_json", F.when(topic.isin(*JSON_TOPICS), F.col("value"))), "_json", "_doc")
    members = {"user-events": ["purchase_event", "login_event", "search_event"], "transport-events": ["truck", "plane", "delivery"]}
    currencies = {"fx-payments": list(FX_RATES_TO_USD), "beer-purchases": BEER_CURRENCIES}
    currency = field("_doc", "$.currency", "string")
    broken = F.coalesce(json_failure_reason("_json"), F.when(F.col("_json").isNotNull() & ~F.col("_doc_is_object"), F.lit("shape")))
    for name, choices in members.items():
        broken = F.coalesce(broken, F.when((topic == name) & F.col("_json").isNotNull() & _first_member("_doc", choices).isNull(), F.lit("member")))
    for name, known in currencies.items():
        accepted = F.coalesce(currency.isin(*known), F.lit(False))
        broken = F.coalesce(broken, F.when((topic == name) & F.col("_json").isNotNull() & ~accepted, F.lit("currency")))
    message = decode_trade(F.when(topic == "stock-trades-pb", F.col("value")))
    return (r.withColumn("reason", F.coalesce(broken, F.when(~message["ok"], F.lit("malformed"))))
            .withColumn("landing_day", utc_date_of_ts("ts")).drop("_json", "_doc", "_doc_is_object"))
