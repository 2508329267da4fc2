"""Topic payload expressions: decoding, record time text and strict JSON classification.

A payload counts as well formed only when it is valid UTF-8 holding exactly one
JSON value.  Spark's JSON readers stop after the first value and ignore what
follows, so the text is parsed wrapped in an array with a sentinel element
after it: ``[<payload>,"\\u0001end"]``.  The wrapped text parses to a
two-element array ending in the sentinel exactly when the payload is one
complete JSON value; trailing text, a second value or an unbalanced bracket all
break that shape.  Repeated keys are accepted and the last occurrence wins
(``spark.sql.variant.allowDuplicateKeys``, applied by ``questlog.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questlog.functions.clock import zoneless_epoch

SENTINEL = "\u0001end"

# Reasons a record is set aside as malformed.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NO_EVENT_TYPE = "no_event_type"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value="value") -> Column:
    """Payload bytes as text, byte for byte (invalid UTF-8 is not repaired)."""
    return _col(value).cast("string")


def utc_time_text(ts="timestamp") -> Column:
    """A TIMESTAMP as UTC text ``yyyy-MM-dd HH:mm:ss[.f]`` with trailing zeros trimmed.

    The instant is moved onto a zoneless clock by adding its epoch microseconds
    to the zoneless epoch, so the text does not depend on the session time zone.
    """
    return utc_wall_clock(ts).cast("string")


def utc_wall_clock(ts="timestamp") -> Column:
    """A TIMESTAMP as the zoneless (TIMESTAMP_NTZ) UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), zoneless_epoch())


def _opens_object(text: Column) -> Column:
    """Whether the first character after JSON white space opens an object."""
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1) == F.lit("{")


def _wrapped_parse(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"\\u0001end"]')))


def _single_value(wrapped: Column) -> Column:
    return (F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == F.lit(SENTINEL), F.lit(False))
            & F.try_variant_get(wrapped, "$[2]", "variant").isNull())


def classify_payload(value="value") -> Column:
    """Struct ``(doc variant, event_type string, malformed boolean, reason string)``.

    * ``reason`` is ``invalid_json`` (not UTF-8, or not exactly one JSON value),
      ``not_object`` (valid JSON that is not an object), ``no_event_type`` (an
      object without that key) or NULL for a well-formed event.
    * ``event_type`` is the top-level value when it is a JSON string, exactly as
      written (escapes decoded); otherwise NULL.

    The parse is written once and referenced without conditions around it, so
    code generation can evaluate it once per row.
    """
    v = _col(value)
    text = payload_text(v)
    wrapped = _wrapped_parse(text)
    single = F.is_valid_utf8(v) & _single_value(wrapped)
    is_object = single & (_opens_object(text))
    raw_type = F.try_variant_get(wrapped, "$[0].event_type", "variant")
    has_type = is_object & raw_type.isNotNull()
    is_string = F.coalesce(F.schema_of_variant(raw_type) == F.lit("STRING"), F.lit(False))
    event_type = F.when(has_type & is_string, F.try_variant_get(wrapped, "$[0].event_type", "string"))
    reason = (F.when(~single, F.lit(INVALID_JSON))
              .when(~is_object, F.lit(NOT_OBJECT))
              .when(~has_type, F.lit(NO_EVENT_TYPE)))
    doc = F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))
    return F.struct(doc.alias("doc"), event_type.alias("event_type"),
                    reason.isNotNull().alias("malformed"), reason.alias("reason"))


def lax_event_type(value="value") -> Column:
    """event_type as a lenient JSON reader sees it (last repeated key wins).

    Whenever the strict reading yields a string event_type, this yields the
    same string, so it is a cheap pre-filter before the strict check.
    """
    return F.from_json(payload_text(value), "event_type string")["event_type"]


def strict_json(text) -> Column:
    """The single JSON value held by ``text`` as a VARIANT, or NULL when it is not exactly one value.

    White space around the value is allowed; trailing text, a second value,
    single quotes or an empty string give NULL.  A JSON ``null`` gives a
    variant null, which is not SQL NULL.
    """
    wrapped = _wrapped_parse(_col(text))
    return F.when(_single_value(wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object(text) -> Column:
    """The JSON object held by ``text`` as a VARIANT, or NULL when the text is not exactly one object."""
    t = _col(text)
    return F.when(_opens_object(t), strict_json(t))


def string_field(doc, name: str) -> Column:
    """Top-level field of a VARIANT object when it is a JSON string, else NULL."""
    raw = F.try_variant_get(_col(doc), "$['" + name.replace("'", "\\'") + "']", "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))
