"""Order lines out of mixed XML and JSON messages."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from skein.functions.xmltools import local_name, parse_error
from skein.operators.routes import text_body

_TEXT = StringType()
_ITEM = StructType([StructField(name, _TEXT) for name in ("sku", "qty", "price")])
_ORDER = StructType([
    *(StructField(name, _TEXT) for name in ("format", "order_id", "customer")),
    StructField("items", ArrayType(_ITEM)), StructField("reason", _TEXT),
])


def _plain(value) -> str | None:
    """A JSON value as text; objects, lists and null have none."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if not isinstance(value, str):
        return None
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")  # half of a pair has no UTF-8 form


def _json_order(body: str) -> dict | None:
    order = json.loads(body, parse_int=str, parse_float=str, parse_constant=_refuse)
    if not isinstance(order, dict) or "order_id" not in order or not isinstance(order.get("items"), list):
        return None
    customer, items = order.get("customer"), [i if isinstance(i, dict) else {} for i in order["items"]]
    return {
        "format": "json", "order_id": _plain(order["order_id"]),
        "customer": _plain(customer.get("name")) if isinstance(customer, dict) else None,
        "items": [{name: _plain(item.get(name)) for name in _ITEM.names} for item in items],
    }


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def _xml_order(root) -> dict | None:
    if local_name(root.tag) != "order":
        return None

    def child(element, name: str) -> str | None:
        found = next((c for c in element if local_name(c.tag) == name), None)
        return None if found is None else "".join(found.itertext())

    return {
        "format": "xml", "order_id": root.get("id"), "customer": child(root, "customer"),
        "items": [
            {"sku": item.get("sku"), "qty": child(item, "qty"), "price": child(item, "price")}
            for item in root if local_name(item.tag) == "item"
        ],
    }


@pandas_udf(_ORDER)
def read_order(bodies: pd.Series) -> pd.DataFrame:
    """The order in each XML or JSON body as text values, or the reason why a body is neither.

    All fields are NULL for well-formed bodies that hold no order.
    """
    rows = []
    for body in bodies:
        order, reason = None, None
        if body is not None and body.lstrip("\ufeff \t\r\n").startswith("<"):
            root, reason = parse_error(body)
            if reason:
                reason = f"not well-formed XML: {reason}"
            else:
                order = _xml_order(root)
        elif body is not None:
            try:
                order = _json_order(body)
            except ValueError as error:
                reason = f"invalid JSON: {error}"
            except RecursionError:
                reason = "JSON nested too deeply"
        rows.append({**dict.fromkeys(_ORDER.names), **(order or {}), "reason": reason})
    return pd.DataFrame(rows, columns=_ORDER.names)


def first_bodies(feed: DataFrame) -> DataFrame:
    """``(msg_id, order, body)`` for every message, read from its first delivery with a value.

    Deliveries come in the order of channel, partition and offset.  ``order`` is
    the result of :func:`read_order`; ``body`` is kept only beside a reason.
    Each task reduces its own rows first, so a message that is delivered very often is no
    burden on one task.
    """
    body = text_body()
    looks_structured = body.rlike(r"\A[\x{FEFF}\s]*[<{]")
    read = feed.where(F.octet_length("value") > 0).select(
        "msg_id", F.struct("channel", "partition", "offset").alias("_at"), F.when(looks_structured, body).alias("body")
    ).withColumn("order", read_order("body"))
    kept = F.struct("order", F.when(F.col("order.reason").isNotNull(), F.col("body")).alias("body"))
    return read.groupBy("msg_id").agg(F.min_by(kept, "_at").alias("_first")).select("msg_id", "_first.*")


def _exactly(text: Column, kind: str) -> Column:
    """``text`` as a number of type ``kind``; NULL if it is none or would have to be rounded."""
    number = text.try_cast(kind)
    return F.when(number == text.try_cast("decimal(38,18)"), number)


def order_lines(messages: DataFrame) -> DataFrame:
    """One typed row for each item of the orders among :func:`first_bodies`.

    Values that are missing or don't fit the type of their column are NULL.
    """
    lines = messages.select("msg_id", "order", F.posexplode("order.items").alias("item_no", "item"))
    return lines.select(
        "msg_id", "item_no", "order.format", _exactly(F.col("order.order_id"), "bigint").alias("order_id"), "order.customer",
        "item.sku", _exactly(F.col("item.qty"), "int").alias("qty"), _exactly(F.col("item.price"), "decimal(10,2)").alias("price"),
    )


def malformed(messages: DataFrame) -> DataFrame:
    """Messages that start like XML or JSON but are neither, each with the reason and its text."""
    return messages.where(F.col("order.reason").isNotNull()).select("msg_id", "order.reason", "body")
