"""The captured websocket feed: kline envelopes to typed candle records and topic records.

A message is accepted when its payload is JSON whose ``data`` object holds an
integer ``E``, a string ``s`` and an object ``k`` with all of t, o, h, l, c,
v, n, q, V, Q present and non-null; ``t`` and ``n`` are integers, and the
eight prices and volumes are JSON numbers or strings holding a decimal
number. Everything else (cut-off text, subscription replies without
``data``, envelopes without ``k``, nulls, junk values) is rejected, and
``normalize_feed`` plus ``feed_rejects`` cover every message exactly once.

Parsing uses ``try_parse_json`` into a VARIANT: keys are case-sensitive
(``v``/``V`` and ``q``/``Q`` differ only by case) and a value's JSON type is
visible, so quoted and bare numbers are both read exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelab.functions import millis_to_timestamp
from candlelab.schema import FEED_KLINE_FIELDS
from candlelab.sources.registry import listed_symbols, routed_symbols

DEFAULT_TOPIC = "btc-usdt"
# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Follows a text that is being parsed, to tell whether the parser reached its end.
END_MARK = "end of text"
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")


def with_parsed_json(df: DataFrame, text: Column, alias: str = "_v") -> DataFrame:
    """Add ``alias``: ``text`` parsed once per row into a VARIANT (NULL when it is not JSON).

    The parse runs inside a one-element ``explode``. Filter pushdown moves
    predicates below projections by inlining them, which would re-parse the
    text for every field test; a predicate on a generator's output stays above
    the generator, so each message is parsed exactly once.

    The parser stops after the first value of a text. The text is therefore
    wrapped into an array before an end mark: only if the mark comes right
    after the value was all of the text that one value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))
    parsed = df.select("*", F.explode(F.array(F.try_parse_json(wrapped))).alias("_wrapped"))
    at = {i: F.try_variant_get("_wrapped", f"$[{i}]", "variant") for i in (0, 2)}
    whole = F.try_variant_get("_wrapped", "$[1]", "string").eqNullSafe(F.lit(END_MARK)) & at[2].isNull()
    return with_evaluated(parsed, {alias: F.when(whole, at[0])}).drop("_wrapped")


def with_evaluated(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    The expressions run inside a one-row ``inline`` generator, so later filters
    and projections read the results instead of inlining (and re-running) the
    expressions, which is what happens to ordinary projected columns.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` of a variant (``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ``VOID`` for null...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == "BIGINT", F.lit(False))


def is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _number_or_decimal_text(v: Column, path: str) -> Column:
    """True for a JSON number or a string holding a decimal number.

    A number's text and a string's content both come back from a ``string``
    read, and a number's text is itself a decimal number; JSON null, booleans,
    objects and arrays fail the pattern. One read per field, no type lookup.
    """
    return F.coalesce(F.try_variant_get(v, path, "string").rlike(DECIMAL_TEXT), F.lit(False))


def parse_feed(messages: DataFrame, with_closed: bool = False) -> DataFrame:
    """Add ``accepted`` and the typed record fields (NULL when not accepted) to each feed message.

    ``with_closed`` adds ``is_closed``: whether the message says, as a JSON boolean, that its minute is over.
    """
    rows = with_parsed_json(messages, F.col("payload"))
    v = F.col("_v")
    # A path below ``data`` or ``k`` only resolves inside an object, so the
    # integer tests on E and t also establish that both are objects.
    ok = (
        is_integer(v, "$.data.E")
        & F.coalesce(json_type(v, "$.data.s") == "STRING", F.lit(False))
        & is_integer(v, "$.data.k.t")
        & is_integer(v, "$.data.k.n")
    )
    for key, _ in FEED_KLINE_FIELDS:
        ok = ok & _number_or_decimal_text(v, f"$.data.k.{key}")
    raw = {
        "_accepted": ok,
        "_symbol": F.try_variant_get(v, "$.data.s", "string"),
        "_event_ms": F.try_variant_get(v, "$.data.E", "bigint"),
        "_open_ms": F.try_variant_get(v, "$.data.k.t", "bigint"),
        **{f"_{name}": F.try_variant_get(v, f"$.data.k.{key}", "double") for key, name in FEED_KLINE_FIELDS},
        "_number_of_trades": F.try_variant_get(v, "$.data.k.n", "bigint"),
    }
    if with_closed:
        closed = F.try_variant_get(v, "$.data.k.x", "boolean") & (json_type(v, "$.data.k.x") == "BOOLEAN")
        raw["_is_closed"] = F.coalesce(closed, F.lit(False))
    rows = with_evaluated(rows, raw)
    accepted = F.col("_accepted")

    def field(name: str) -> Column:
        return F.when(accepted, F.col(f"_{name}")).alias(name)

    return rows.select(
        *messages.columns,
        accepted.alias("accepted"),
        field("symbol"),
        field("event_ms"),
        field("open_ms"),
        *[field(name) for _, name in FEED_KLINE_FIELDS],
        field("number_of_trades"),
        *([F.col("_is_closed").alias("is_closed")] if with_closed else []),
    )


def normalize_feed(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed candle records, one row per message (repeats included)."""
    return _records(parse_feed(messages).where(F.col("accepted")))


def closed_candles(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Records of finished minutes with their ``pair_id``, of symbols that belong to one listed pair; repeats included."""
    # Before parsing, texts without the flag's key are left out; the flag itself is read from the parsed message.
    parsed = parse_feed(messages.where(F.contains("payload", F.lit("true"))), with_closed=True)
    return _records(parsed.where("accepted AND is_closed")).join(listed_symbols(registry), "symbol")


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "capture_seq",
        "symbol",
        millis_to_timestamp("event_ms").alias("event_time"),
        millis_to_timestamp("open_ms").alias("open_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_asset_volume",
        "number_of_trades",
        "taker_buy_base_asset_volume",
        "taker_buy_quote_asset_volume",
    )


def feed_rejects(messages: DataFrame) -> DataFrame:
    """The messages the producer drops as malformed, unchanged."""
    return parse_feed(messages).where(~F.col("accepted")).select(*messages.columns)


def candle_value_json() -> Column:
    """The flat JSON value of a topic record, built from a normalized feed record."""
    return F.to_json(
        F.struct(
            F.col("open_ms").alias("open_time"),
            F.col("open"),
            F.col("high"),
            F.col("close"),
            F.col("low"),
            F.col("volume"),
            F.col("number_of_trades").alias("num_trades"),
            F.col("quote_asset_volume"),
            F.col("taker_buy_base_asset_volume").alias("taker_base_asset_volume"),
            F.col("taker_buy_quote_asset_volume").alias("taker_quote_asset_volume"),
        )
    )


def route_candles(messages: DataFrame, registry: DataFrame, default_topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Producer step: accepted feed messages as ``(capture_seq, topic, key, value)`` topic records.

    The topic is the registry's topic for the message's symbol. A symbol without
    one goes to ``default_topic``, or is dropped when ``default_topic`` is None.
    The key is the message's event time ``E`` in decimal digits.
    """
    parsed = parse_feed(messages).where(F.col("accepted"))
    routes = routed_symbols(registry)
    how = "inner" if default_topic is None else "left"
    joined = parsed.join(routes, "symbol", how)
    topic = F.col("topic") if default_topic is None else F.coalesce(F.col("topic"), F.lit(default_topic))
    return joined.select(
        "capture_seq",
        topic.alias("topic"),
        F.col("event_ms").cast("string").alias("key"),
        candle_value_json().alias("value"),
    )


def unrouted_symbols(normalized: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed symbols without a topic of their own, with their message counts and time span.

    Messages are aggregated per symbol first (partial aggregation), so only one
    row per symbol meets the registry.
    """
    per_symbol = normalized.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    routes = routed_symbols(registry)
    listed = registry.select("symbol").distinct().withColumn("listed", F.lit(True))
    out = per_symbol.join(routes, "symbol", "left_anti").join(listed, "symbol", "left")
    return out.select(
        "symbol",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "messages",
        "first_event_time",
        "last_event_time",
    )
