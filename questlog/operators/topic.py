"""Operators over broker records of the event topic.

Records carry the Kafka source columns (key, value, topic, partition, offset,
timestamp, timestampType).  The same operators serve a bounded dump, a batch
read of the topic and a streaming read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questlog.functions import payload

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

USER_INFO_TYPE = "struct<password:string,session_datetime:string,inventory:array<string>>"

DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class EventFamily:
    """One family of events landed in its own table.

    ``fields`` lists ``(column, json_key, type)`` in written order, after the
    ``raw_event`` and ``timestamp`` columns every family starts with.
    """

    name: str
    event_types: tuple[str, ...]
    fields: tuple[tuple[str, str, str], ...]

    @property
    def columns(self) -> list[str]:
        return ["raw_event", "timestamp"] + [c for c, _, _ in self.fields]

    @property
    def ddl(self) -> str:
        parts = ["raw_event string", "timestamp string"] + [f"{c} {t}" for c, _, t in self.fields]
        return ", ".join(parts)


_HEADERS = (("accept", "Accept", "string"), ("host", "Host", "string"), ("user_agent", "User-Agent", "string"))

# The three families the game's stream jobs land, with their written schemas.
BUY = EventFamily("buy", ("buy_item",), _HEADERS + (
    ("event_type", "event_type", "string"), ("username", "username", "string"),
    ("item_type", "item_type", "string"), ("cookie", "Cookie", "string"),
    ("item_quality", "item_quality", "string"), ("user_info", "user_info", USER_INFO_TYPE)))
GUILD = EventFamily("guild", ("join_guild",), _HEADERS + (
    ("event_type", "event_type", "string"), ("username", "username", "string"),
    ("cookie", "Cookie", "string"), ("guild_name", "guild_name", "string")))
USER = EventFamily("user", ("signup", "login"), _HEADERS + (
    ("event_type", "event_type", "string"), ("user_info", "user_info", USER_INFO_TYPE),
    ("cookie", "Cookie", "string")))
FAMILIES = {f.name: f for f in (BUY, GUILD, USER)}

# Wider tables of the same events: the inventory a purchase left, and accounts with guild and return code.
BUY_WITH_INVENTORY = EventFamily("buy_inventory", BUY.event_types, BUY.fields + (
    ("inventory", "inventory", "array<string>"),))
ACCOUNT = EventFamily("account", USER.event_types, _HEADERS + (
    ("event_type", "event_type", "string"),
    ("user_info", "user_info", "struct<password:string,session_datetime:string,inventory:array<string>,guild:string>"),
    ("cookie", "Cookie", "string"), ("return_code", "return_code", "string")))
MASK = "***"


def _json_path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def classify(records: DataFrame) -> DataFrame:
    """Add ``ev``: the strict classification of each payload (see ``payload.classify_payload``)."""
    return records.withColumn("ev", payload.classify_payload("value"))


def _guard(malformed: Column, on_malformed: str) -> Column:
    if on_malformed == DROP:
        return F.lit(True)
    if on_malformed == FAIL:
        return F.when(malformed, F.raise_error(F.lit("malformed event payload"))).otherwise(F.lit(True))
    raise ValueError(f"on_malformed must be {DROP!r} or {FAIL!r}")


def family_records(records: DataFrame, family: EventFamily, on_malformed: str = DROP) -> DataFrame:
    """Records whose event_type is exactly one of the family's types; malformed ones dropped (or fail)."""
    types = list(family.event_types)
    if on_malformed == DROP:
        records = records.where(payload.lax_event_type("value").isin(types))
    c = classify(records)
    keep = F.col("ev.event_type").isin(types)
    return c.where(_guard(F.col("ev.malformed"), on_malformed) & keep)


def extract_family(records: DataFrame, family: EventFamily, on_malformed: str = DROP,
                   raw_event: Column | None = None) -> DataFrame:
    """Typed family table: raw_event (by default the payload text), record time text, then the family's fields.

    The payload is parsed once into a VARIANT; each field is read by its exact
    JSON key (repeated keys: the last one) and cast to its declared type.  A key
    missing from the payload, or a value of another type, gives NULL.
    """
    selected = family_records(records, family, on_malformed)
    fields = [
        F.try_variant_get(F.col("ev.doc"), _json_path(key), typ).alias(col)
        for col, key, typ in family.fields
    ]
    return selected.select(
        (payload.payload_text("value") if raw_event is None else raw_event).alias("raw_event"),
        payload.utc_time_text("timestamp").alias("timestamp"),
        *fields,
    )


def text_field(key: str) -> Column:
    """A top-level payload field of classified records where it is a JSON string, else NULL."""
    value = F.try_variant_get(F.col("ev.doc"), _json_path(key), "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def text_list_field(key: str) -> Column:
    """A top-level payload field of classified records where it is an array of JSON strings, else NULL."""
    value = F.try_variant_get(F.col("ev.doc"), _json_path(key), "variant")
    texts = F.try_variant_get(value, "$", "array<string>")
    is_list = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_list & ~F.exists(texts, lambda t: t.isNull()), texts)


def masked_payload() -> Column:
    """The payload of classified records as JSON text with the password in ``user_info`` masked."""
    def entries(doc: Column) -> Column:
        return F.try_variant_get(doc, "$", "map<string,variant>")

    def mask(key: Column, value: Column) -> Column:
        return F.when((key == "password") & ~F.is_variant_null(value), F.parse_json(F.lit(f'"{MASK}"'))).otherwise(value)

    def mask_account(key: Column, value: Column) -> Column:
        account = F.when(key == "user_info", F.transform_values(entries(value), mask))
        return F.coalesce(F.to_variant_object(account), value)

    return F.to_json(F.transform_values(entries(F.col("ev.doc")), mask_account))


def extract_accounts(records: DataFrame, mask: bool = True, on_malformed: str = DROP) -> DataFrame:
    """Signup and login events with guild and return code; ``mask`` hides every password, also in ``raw_event``."""
    if not mask:
        return extract_family(records, ACCOUNT, on_malformed)
    accounts = extract_family(records, ACCOUNT, on_malformed, masked_payload())
    hidden = F.col("user_info").withField("password", F.when(F.col("user_info.password").isNotNull(), F.lit(MASK)))
    return accounts.withColumn("user_info", hidden)


def envelope(records: DataFrame) -> DataFrame:
    """Payload text and record time text only."""
    return records.select(
        payload.payload_text("value").alias("raw_event"),
        payload.utc_time_text("timestamp").alias("timestamp"))


def filter_payload(records: DataFrame, predicate, on_malformed: str = DROP) -> DataFrame:
    """Records whose payload text satisfies ``predicate``.

    ``predicate`` is a function from the payload text column to a boolean
    column (built-in expressions, ``udf`` or ``pandas_udf`` alike).  False or
    NULL drops the record; with ``on_malformed='fail'`` a malformed payload
    stops the job instead.
    """
    text = payload.payload_text("value")
    cond = predicate(text)
    if on_malformed == FAIL:
        cond = _guard(payload.classify_payload("value")["malformed"], FAIL) & cond
    return records.where(F.coalesce(cond, F.lit(False)))


def event_type_counts(records: DataFrame) -> DataFrame:
    """Records per (event_type, malformed); exact types, malformed ones with NULL type."""
    c = classify(records)
    return c.groupBy(F.col("ev.event_type").alias("event_type"), F.col("ev.malformed").alias("malformed")).agg(
        F.count(F.lit(1)).alias("records"))


def quarantine(records: DataFrame) -> DataFrame:
    """The malformed records, with the reason the extraction jobs drop them."""
    c = classify(records).where(F.col("ev.malformed"))
    return c.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.is_valid_utf8("value"), payload.payload_text("value")).alias("raw_event"),
        F.col("ev.reason").alias("reason"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """First/last offset, record count and time range per (topic, partition)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time"))


def bounded_replay(records: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Records with ``start <= offset < end`` per partition.

    ``ranges`` maps ``(topic, partition)`` or ``partition`` to ``(start, end)``;
    either bound may be None (earliest / one past the latest).  Partitions not
    listed are read whole.  The bounds become plain predicates on ``offset``,
    which Parquet pushes down to row groups.
    """
    if not ranges:
        return records.select(*RECORD_COLUMNS)
    cond = None
    listed = []
    for k, (start, end) in ranges.items():
        topic, part = (k if isinstance(k, tuple) else (None, k))
        c = F.col("partition") == F.lit(part)
        if topic is not None:
            c = c & (F.col("topic") == F.lit(topic))
        listed.append(c)
        if start is not None:
            c = c & (F.col("offset") >= F.lit(start))
        if end is not None:
            c = c & (F.col("offset") < F.lit(end))
        cond = c if cond is None else (cond | c)
    unlisted = ~F.greatest(*[F.coalesce(x, F.lit(False)) for x in listed]) if len(listed) > 1 else ~listed[0]
    return records.where(cond | unlisted).select(*RECORD_COLUMNS)


def kafka_reader_options(bootstrap_servers: str, topic: str = "events",
                         starting_offsets: str = "earliest", ending_offsets: str | None = None) -> dict:
    """Options for ``spark.read``/``readStream.format('kafka')`` on the event topic.

    Starting offsets default to ``earliest`` so a first run lands the records
    already in the topic.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    return opts


# Every field any family declares, for parsing a payload without knowing its family.
ALL_EVENT_FIELDS = (
    ("event_type", "event_type", "string"), ("username", "username", "string"),
    ("item_type", "item_type", "string"), ("inventory", "inventory", "array<string>"),
    ("item_quality", "item_quality", "string"), ("guild_name", "guild_name", "string"),
    ("user_info", "user_info", "struct<password:string,session_datetime:string,inventory:array<string>,guild:string>"),
    ("return_code", "return_code", "string"),
) + _HEADERS + (("cookie", "Cookie", "string"),)


def parse_events(records: DataFrame) -> DataFrame:
    """Every well-formed record with its payload parsed into one declared struct.

    Nested ``user_info`` and the ``inventory`` array keep their shape; keys the
    struct does not declare are left out, declared keys that are missing are NULL.
    """
    c = classify(records).where(~F.col("ev.malformed"))
    event = F.struct(*[F.try_variant_get(F.col("ev.doc"), _json_path(key), typ).alias(col)
                       for col, key, typ in ALL_EVENT_FIELDS])
    return c.select("topic", "partition", "offset", event.alias("event"))


def extract_families(records: DataFrame, families: tuple[EventFamily, ...] = (BUY, GUILD, USER),
                     on_malformed: str = DROP) -> DataFrame:
    """The rows of several families in one log, from one parse of the topic; duplicates kept.

    A column is NULL in the rows of a family that does not declare it, whatever the payload
    holds.  An event type belongs to one family.
    """
    declared = {}
    for family in families:
        for field in family.fields:
            declared.setdefault(field, []).extend(family.event_types)
    selected = family_records(records, EventFamily("log", tuple(t for f in families for t in f.event_types), ()), on_malformed)
    return selected.select(
        payload.payload_text("value").alias("raw_event"), payload.utc_time_text("timestamp").alias("timestamp"),
        *[F.when(F.col("ev.event_type").isin(types), F.try_variant_get(F.col("ev.doc"), _json_path(key), typ)).alias(column)
          for (column, key, typ), types in declared.items()])


def _json_type(value: Column) -> Column:
    """string, number, boolean, array or object; NULL for a JSON null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", None).when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def _declared_fields(families: tuple[EventFamily, ...]) -> list[tuple[str, str, str, str]]:
    """(event_type, parent, field, json_type) of everything the families' schemas hold."""
    json_types = {"string": "string", "struct": "object", "array": "array"}
    found = []
    for family in families:
        for _, key, ddl in family.fields:
            kind = StructType.fromDDL(f"field {ddl}")["field"].dataType
            inner = [(key, f.name, f.dataType) for f in kind] if isinstance(kind, StructType) else []
            found += [(event_type, parent, name, json_types[t.typeName()])
                      for event_type in family.event_types for parent, name, t in [("", key, kind), *inner]]
    return found


def undeclared_fields(records: DataFrame, families: tuple[EventFamily, ...] = (BUY, GUILD, USER)) -> DataFrame:
    """Payload fields and types that the landing jobs drop, because no schema of their event type declares them.

    One row per event_type, parent ('' or the declared object that holds the field),
    field and json_type, with the number of records and the time of the first one.
    JSON nulls have no type and are not reported.
    """
    declared = records.sparkSession.createDataFrame(
        _declared_fields(families), "event_type string, parent string, field string, json_type string")
    objects = sorted({(event_type, field) for event_type, parent, field, kind in _declared_fields(families) if kind == "object"})

    def entries(value: Column) -> Column:
        return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))

    events = classify(records).where(F.col("ev.event_type").isin([t for family in families for t in family.event_types]))
    fields = events.select(F.col("ev.event_type").alias("event_type"), "timestamp", F.inline(entries(F.col("ev.doc"))))
    declared_object = F.struct("event_type", "key").isin([F.struct(F.lit(t), F.lit(f)) for t, f in objects])
    inner = F.when(declared_object & (_json_type(F.col("value")) == "object"), F.transform(
        entries(F.col("value")), lambda e: F.struct(F.col("key").alias("parent"), e["key"].alias("field"), e["value"].alias("value"))))
    here = F.array(F.struct(F.lit("").alias("parent"), F.col("key").alias("field"), F.col("value")))
    every = fields.select("event_type", "timestamp", F.inline(F.concat(here, F.coalesce(inner, F.slice(here, 1, 0)))))
    found = every.select("event_type", "parent", "field", _json_type(F.col("value")).alias("json_type"), "timestamp")
    return found.where("json_type is not null").groupBy("event_type", "parent", "field", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen")).join(
        declared, ["event_type", "parent", "field", "json_type"], "left_anti")
