"""Protobuf trade payloads, decoded and encoded in Arrow batches.

Spark's own ``from_protobuf`` / ``to_protobuf`` need the spark-protobuf
package on the classpath.  Where it is absent, these functions run the
message codec from the ``protobuf`` Python package inside a vectorised
Arrow UDF: Spark still partitions and schedules the work, and each task
decodes a whole Arrow batch.

The trade message (proto3):
``1 symbol string, 2 share_price double, 3 number_shares int32,
4 isPurchase bool, 5 timestamp int64``.
"""

from __future__ import annotations

import pyarrow as pa
from google.protobuf.message import DecodeError
from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.columns import col

TRADE_SCHEMA = ("ok boolean, symbol string, share_price double, number_shares int, "
                "is_purchase boolean, timestamp_ms bigint")
TRADE_TYPE = pa.struct([("ok", pa.bool_()), ("symbol", pa.string()), ("share_price", pa.float64()),
                        ("number_shares", pa.int32()), ("is_purchase", pa.bool_()), ("timestamp_ms", pa.int64())])
#: Columns whose name differs from that of their message field.
FIELDS = {"is_purchase": "isPurchase", "timestamp_ms": "timestamp"}

_MESSAGE = None


def trade_message_class():
    """The trade message class, built once per Python worker from a descriptor."""
    global _MESSAGE
    if _MESSAGE is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        fdp = descriptor_pb2.FileDescriptorProto(name="rivulet_trade.proto", package="rivulet",
                                                 syntax="proto3")
        msg = fdp.message_type.add(name="StockTransaction")
        t = descriptor_pb2.FieldDescriptorProto
        for number, (name, kind) in enumerate([("symbol", t.TYPE_STRING),
                                               ("share_price", t.TYPE_DOUBLE),
                                               ("number_shares", t.TYPE_INT32),
                                               ("isPurchase", t.TYPE_BOOL),
                                               ("timestamp", t.TYPE_INT64)], start=1):
            msg.field.add(name=name, number=number, type=kind, label=t.LABEL_OPTIONAL)
        pool = descriptor_pool.DescriptorPool()
        pool.Add(fdp)
        _MESSAGE = message_factory.GetMessageClass(pool.FindMessageTypeByName("rivulet.StockTransaction"))
    return _MESSAGE


def _decode(values: pa.Array) -> pa.Array:
    cls = trade_message_class()
    rows = []
    for b in values.to_pylist():
        if b is None:
            rows.append((True, None, None, None, None, None))
            continue
        m = cls()
        try:
            m.ParseFromString(b)
        except DecodeError:
            rows.append((False, None, None, None, None, None))
            continue
        rows.append((True, m.symbol, m.share_price, m.number_shares, m.isPurchase, m.timestamp))
    return pa.array([dict(zip(TRADE_TYPE.names, r, strict=True)) for r in rows], TRADE_TYPE)


def decode_trade(value: str | Column) -> Column:
    """Struct of the decoded trade; ``ok`` is false for a malformed message,
    and a null value gives null fields with ``ok`` true.  Absent fields take
    proto3 defaults; unknown fields are ignored."""
    return F.arrow_udf(_decode, TRADE_SCHEMA)(col(value))


def _encode(trades: pa.Array) -> pa.Array:
    cls = trade_message_class()
    out = []
    for r in trades.to_pylist():
        given = {FIELDS.get(k, k): v for k, v in (r or {}).items() if v is not None}
        out.append(cls(**given).SerializeToString() if given else None)
    return pa.array(out, pa.binary())


def encode_trade(symbol, share_price, number_shares, is_purchase, timestamp_ms) -> Column:
    """Binary trade message from its five fields (all null gives null)."""
    return F.arrow_udf(_encode, "binary")(F.struct(col(symbol).alias("symbol"), col(share_price).alias("share_price"),
                            col(number_shares).alias("number_shares"),
                            col(is_purchase).alias("is_purchase"),
                            col(timestamp_ms).alias("timestamp_ms")))
