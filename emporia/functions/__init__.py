"""Column-level building blocks: message codecs and event ordering."""

from emporia.functions.messages import (
    encode_messages,
    event_time,
    items_array,
    items_text,
    parse_clicks,
    parse_orders,
    utf8_text,
    utf8_text_lenient,
    with_items_array,
    with_items_text,
)
from emporia.functions.ordering import event_order, status_rank

__all__ = [
    "encode_messages",
    "event_order",
    "event_time",
    "items_array",
    "items_text",
    "parse_clicks",
    "parse_orders",
    "status_rank",
    "utf8_text",
    "utf8_text_lenient",
    "with_items_array",
    "with_items_text",
]
