"""JSON message payloads of survey rows.

Publishing packs a row into a JSON object with ``to_json`` (null fields are left out,
non-ASCII is kept, no white space).  Consuming parses the payload once into a VARIANT
and reads each field only when its JSON type is the expected one, so a number where
text is expected, or text where a boolean is expected, gives null rather than being
coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.schemas import STAGED_SURVEY, TOPIC_KEYS

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def encode_json(columns: list[str], keys: dict[str, str] | None = None) -> Column:
    """One JSON object per row from ``columns``, published under ``keys`` names."""
    keys = keys or {}
    return F.to_json(F.struct(*[F.col(c).alias(keys.get(c, c)) for c in columns]))


def encode_survey_row() -> Column:
    """JSON text of a staged survey row with the topic's key spellings."""
    return encode_json([f.name for f in STAGED_SURVEY.fields], TOPIC_KEYS)


def decode_value(value: Column) -> Column:
    """Message bytes as UTF-8 text; the JSON is not parsed."""
    return value.cast("string")


def parse_object(text: Column) -> Column:
    """The payload as a VARIANT when it is valid UTF-8 and exactly one JSON object, else null.

    A parser may stop after the first value, so the payload is wrapped: what follows it
    must still be there once the whole is parsed.  As a list it must parse too, so that it
    cannot bring fields of its own into the wrapping.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')))
    v = F.try_variant_get(whole, "$.v", "variant")
    complete = F.try_variant_get(whole, "$.end", "int") == 1
    return F.when(F.is_valid_utf8(text) & alone & complete & F.schema_of_variant(v).startswith("OBJECT"), v)


def _field_type(obj: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(obj, f"$.{key}", "variant"))


def typed_field(obj: Column, key: str, data_type: T.DataType) -> Column:
    """One field of a parsed object, null when missing, JSON null or of the wrong type."""
    path = f"$.{key}"
    kind = _field_type(obj, key)
    if isinstance(data_type, T.StringType):
        return F.when(kind == "STRING", F.variant_get(obj, path, "string"))
    if isinstance(data_type, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(obj, path, "boolean"))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        target = "int" if isinstance(data_type, T.IntegerType) else "bigint"
        return F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(obj, path, target))
    if isinstance(data_type, T.DateType):
        text = F.when(kind == "STRING", F.variant_get(obj, path, "string"))
        return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    raise ValueError(f"unsupported payload field type {data_type}")


def survey_fields(obj: Column) -> list[Column]:
    """The 18 staged columns read from a parsed topic object, named as staged."""
    return [typed_field(obj, TOPIC_KEYS[f.name], f.dataType).alias(f.name)
            for f in STAGED_SURVEY.fields]
