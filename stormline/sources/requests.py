"""Scoring requests: JSON bodies to typed dataset columns, and the request rules.

Each Arrow batch of bodies is parsed once and turned into columns, so each of the
26 fields is matched by its exact (case-sensitive) name and typed by the JSON type it
carries. Unknown keys are ignored and a JSON null counts as an absent key. Arrow's
reader takes the plain bodies, which hold known fields of the expected types alone;
the ``json`` module takes all others. The rules on the values are Spark expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormline.functions.cleaning import PLAIN_DECIMAL
from stormline.spec import (
    NON_NEGATIVE_FIELDS,
    PERCENT_FIELDS,
    REQUEST_MONTH_FIELD,
    REQUEST_NUMERIC_FIELDS,
    REQUEST_TEXT_FIELDS,
)

REQUEST_KEYS = ("request_id", "sent_ts", "client_id", "channel", "event_id", "model_version")
DECIMAL_TEXT = re.compile(PLAIN_DECIMAL)
INTEGER_TEXT = re.compile(r"^[+-]?[0-9]+$")
LARGEST_LONG = 2**63 - 1
INFINITY = float("inf")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered copies are identical rows)."""
    return requests.dropDuplicates(["request_id"])


def _not_json(token: str) -> None:
    raise ValueError(f"{token} is no JSON value")


# Every number is read as a double; NaN and the infinities, which the module lets pass, are no JSON.
_parse = json.JSONDecoder(parse_int=float, parse_constant=_not_json).decode


def json_object(body: str | None) -> dict | None:
    """The JSON object that a body holds, None for any other text."""
    try:
        found = _parse(body) if body else None
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def as_number(value: object) -> float | None:
    if isinstance(value, str) and DECIMAL_TEXT.match(value):
        return float(value)
    return value if isinstance(value, float) and abs(value) != INFINITY else None


def as_text(value: object) -> str | None:
    # half of a surrogate pair is no character
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def as_month(value: object) -> str | None:
    if isinstance(value, str) and INTEGER_TEXT.match(value) and len(value) < 1000:
        month = int(value)
    elif isinstance(value, float) and value.is_integer() and abs(value) <= 2**63:
        month = min(int(value), LARGEST_LONG)
    else:
        return None
    return str(month) if -(2**63) <= month <= LARGEST_LONG else None


READERS: dict[str, Callable[[object], float | str | None]] = {
    **dict.fromkeys(REQUEST_NUMERIC_FIELDS, as_number),
    **dict.fromkeys(REQUEST_TEXT_FIELDS, as_text),
    REQUEST_MONTH_FIELD: as_month,
}


def _plain_body() -> str:
    """The pattern of a body whose values need no conversion: short numbers and texts without escapes."""
    integer = "-?(?:0|[1-9][0-9]{0,14})"
    values = {as_number: integer + r"(?:\.[0-9]{1,15})?", as_text: r'"[^"\\\x00-\x1f]*"', as_month: integer}
    names = {read: "|".join(f for f, r in READERS.items() if r is read) for read in values}
    entry = "|".join(f'"(?:{names[read]})": ?(?:{value}|null)' for read, value in values.items())
    return rf"^\{{(?:(?:{entry}), ?)*(?:{entry})\}}$"


PLAIN_BODY = _plain_body()
PLAIN_SCHEMA = pa.schema([(f, pa.float64() if read is as_number else pa.string() if read is as_text else pa.int64()) for f, read in READERS.items()])
TYPED_COLUMNS = [*REQUEST_KEYS, *map(str.lower, READERS), "type_codes"]
TYPE_CODES = pa.list_(pa.string())


def _plain_columns(bodies: pa.Array) -> list[pa.Array] | None:
    """A column per field of plain bodies, None if one of them names a field twice."""
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(bodies)], pa.int32()), bodies), "\n")[0].as_buffer()
    try:
        table = pyarrow.json.read_json(
            pa.BufferReader(lines),
            read_options=pyarrow.json.ReadOptions(use_threads=False, block_size=lines.size + 1),
            parse_options=pyarrow.json.ParseOptions(explicit_schema=PLAIN_SCHEMA),
        )
    except pa.ArrowInvalid:
        return None
    return [table[f].combine_chunks().cast(pa.float64() if read is as_number else pa.string()) for f, read in READERS.items()]


def _read_columns(texts: pa.Array) -> tuple[list[pa.Array], pa.Array]:
    """A column per field of any bodies, and the codes of fields whose value has the wrong type."""
    parsed = [json_object(body) for body in texts.to_pylist()]
    codes: list[list[str]] = [["body:malformed"] if body is None else [] for body in parsed]
    bodies = [body or {} for body in parsed]
    columns = []
    for field, read in READERS.items():
        values = [body.get(field) for body in bodies]
        # most values are stored as they are, without a call for each
        if read is as_number:
            odd = [i for i, v in enumerate(values) if v is not None and not (type(v) is float and -INFINITY < v < INFINITY)]
        elif read is as_text:
            odd = [i for i, v in enumerate(values) if v is not None and not (type(v) is str and v.isascii())]
        else:
            odd = [i for i, v in enumerate(values) if v is not None]
        for i in odd:
            values[i] = read(values[i])
            if values[i] is None:
                codes[i].append(f"{field}:type")
        columns.append(pa.array(values, pa.float64() if read is as_number else pa.string()))
    return columns, pa.array(codes, TYPE_CODES)


def _typed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The request keys, a column per field and the codes of fields whose value has the wrong type."""
    for batch in batches:
        is_plain = pc.fill_null(pc.match_substring_regex(batch.column("body"), PLAIN_BODY), False)
        plain = batch.filter(is_plain)
        columns = _plain_columns(plain.column("body")) if plain.num_rows else None
        if columns:
            no_codes = pa.array([[]] * plain.num_rows, TYPE_CODES)
            yield pa.RecordBatch.from_arrays([*[plain.column(c) for c in REQUEST_KEYS], *columns, no_codes], TYPED_COLUMNS)
            batch = batch.filter(pc.invert(is_plain))
        if batch.num_rows:
            columns, codes = _read_columns(batch.column("body"))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in REQUEST_KEYS], *columns, codes], TYPED_COLUMNS)


def typed_requests(requests: DataFrame) -> DataFrame:
    """Request keys, the 26 typed columns and ``body_violations`` (type and range codes, unsorted).

    Field F fills column lower(F). Numeric fields take a JSON number or a
    string holding a plain decimal; text fields a JSON string; MONTH an
    integral number or integer string, written as decimal text. A body that is
    not a JSON object gives all fields NULL and the code 'body:malformed'.
    """
    keys = [f"{c} {requests.schema[c].dataType.simpleString()}" for c in REQUEST_KEYS]
    fields = [f"{f.lower()} {'double' if read is as_number else 'string'}" for f, read in READERS.items()]
    typed = requests.select(*REQUEST_KEYS, "body").mapInArrow(_typed_batches, ", ".join([*keys, *fields, "type_codes array<string>"]))

    range_rules: list[Column] = []
    for f in NON_NEGATIVE_FIELDS:
        range_rules.append(F.when(F.col(f.lower()) < 0, F.lit(f"{f}:range")))
    for f in PERCENT_FIELDS:
        c = F.col(f.lower())
        range_rules.append(F.when((c < 0) | (c > 100), F.lit(f"{f}:range")))
    m = F.col("month").try_cast("bigint")
    range_rules.append(F.when((m < 1) | (m > 12), F.lit(f"{REQUEST_MONTH_FIELD}:range")))
    return typed.withColumn("body_violations", F.concat("type_codes", F.array_compact(F.array(*range_rules)))).drop("type_codes")


def with_validity(typed: DataFrame, known_versions: Iterable[str]) -> DataFrame:
    """Add ``violations`` (distinct codes, sorted) and ``valid``.

    ``known_versions`` is the registry's version list (a small, fixed set).
    """
    versions = sorted(set(known_versions))
    unknown = F.when(
        F.col("model_version").isNotNull() & ~F.col("model_version").isin(*versions), F.lit("model_version:unknown")
    )
    codes = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.col("body_violations"), F.array(unknown)))))
    return typed.withColumn("violations", codes).withColumn("valid", F.size("violations") == 0).drop("body_violations")
