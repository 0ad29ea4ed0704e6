"""Strict parsers for text in feeds and raw files. Malformed input returns null and never raises an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    from_json,
    map_entries,
    regexp_extract,
    regexp_replace,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = rf"\A({_DATE}[T ]\d\d:\d\d(?::\d\d)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_time(name: str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM`` with optional seconds. Feeds use UTC, so any time zone suffix is ignored."""
    return regexp_extract(name, _TIME, 1).try_cast("timestamp_ntz")


def parse_measure(name: str) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``1.5d``, ``0x1p3``, ``NaN`` and ``inf``."""
    # Nearly every value starts with 1-9 and ends with a digit. The cast is already strict for those, so skip the regex.
    is_fast_path = f"{name} >= '1' AND {name} < ':' AND contains('0123456789', substring({name}, -1))"
    number = f"if({is_fast_path} OR {name} RLIKE r'{_DECIMAL}', try_cast({name} AS double), null)"
    # Modulo infinity preserves finite numbers and turns an overflow into NaN, without parsing the text twice.
    return expr(f"nanvl({number} % double('infinity'), null)")


def with_json_object(df: DataFrame, json_col: str, fields: str, name: str) -> DataFrame:
    """Add a struct column of ``fields``, which is null unless ``json_col`` is exactly one JSON object.

    ``from_json`` stops after the first value, so it would accept two lines concatenated by a partial
    write. The text is therefore parsed inside an array that must end with a sentinel holding the text's
    hash. The final ``explode`` blocks predicate pushdown, which would repeat the parse for every field
    that a later filter references.
    """
    checksum = f"xxhash64({json_col})"
    wrapped_json = expr(
        f"""concat('[', {json_col}, ',{{"_seal":', {checksum}, '}}]')"""
    )
    items = from_json(
        wrapped_json, f"array<struct<{fields}, _seal: bigint>>", _STRICT_JSON_OPTIONS
    )
    parsed_object = expr(
        f"if(array_size(_items) = 2 AND get(_items, 1)._seal = {checksum}, get(_items, 0), null)"
    )
    return df.withColumn("_items", items).select(
        *df.columns, explode(array(parsed_object)).alias(name)
    )


def json_field_kinds(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into one row per top-level field, adding ``field_name`` and ``json_kind``.

    The number 5 and the string "5" are identical when parsed as text, so every string is first prefixed
    with ``s``. If an object has duplicate keys, the last value is used.
    """
    prefixed_json = regexp_replace(json_col, _JSON_STRING, '"s$1"')
    entries = map_entries(
        from_json(prefixed_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    deduplicated_entries = expr(
        """if(size(array_distinct(_entries.key)) = size(_entries), _entries,
              filter(_entries, (e, i) -> NOT array_contains(slice(_entries.key, i + 2, size(_entries)), e.key)))"""
    )
    kind = expr("""CASE coalesce(left(_entry.value, 1), 'n')
               WHEN 'n' THEN 'null' WHEN 's' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
               WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END""")
    return (
        df.withColumn("_entries", entries)
        .withColumn("_entry", explode(deduplicated_entries))
        .select(
            *df.columns,
            expr("substring(_entry.key, 2) AS field_name"),
            kind.alias("json_kind"),
        )
    )
