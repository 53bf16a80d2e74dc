"""Strict JSON array check for raw catalogue payloads.

Spark's JSON reader is lenient: it ignores text after the value and can be
configured, but not forced, to refuse every RFC 8259 violation. Checking and
splitting bodies are therefore done in Python on the executors, once per payload.
Bodies arrive in Arrow batches, capped in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``, and each is read and answered
before the next, so a worker never holds a whole batch as Python objects.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Ship this module's code with the UDF itself, so executors need only
# pyarrow and the standard library, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_SHAPE = T.StructType(
    [T.StructField("n_elements", T.IntegerType()), T.StructField("shape", T.StringType())]
)


FIELD_TYPES = T.ArrayType(
    T.StructType(
        [
            T.StructField("parent", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("json_type", T.StringType()),
            T.StructField("n_elements", T.LongType()),
            T.StructField("n_objects", T.LongType()),
        ]
    )
)

SURROGATE = re.compile("[\ud800-\udfff]")


class _PlainDecoder(json.JSONDecoder):
    """The standard library's decoder without its compiled parts, whose stack is small."""

    def __init__(self, **hooks: Callable) -> None:
        super().__init__(**hooks)
        self.parse_object, self.parse_array = json.decoder.JSONObject, json.decoder.JSONArray
        self.scan_once = json.scanner.py_make_scanner(self)


def _parsed(text: str, **hooks: Callable) -> object:
    """``json.loads`` for values nested to any depth."""
    try:
        return json.loads(text, **hooks)
    except RecursionError:
        limit = sys.getrecursionlimit()
        # Each level takes two calls; no text can nest deeper than it is long.
        sys.setrecursionlimit(limit + 4 * len(text))
        try:
            return _PlainDecoder(**hooks).decode(text)
        finally:
            sys.setrecursionlimit(limit)


def _refuse_constant(name: str) -> None:
    raise ValueError(f"non-standard JSON constant {name}")


def json_shape(text: str | None) -> tuple[int | None, str]:
    """Classify one text: ``(n, 'array')``, ``(None, 'not_array')`` or ``(None, 'malformed')``.

    Strict RFC 8259: white space may surround the value, nothing may follow
    it; single quotes, comments, NaN and Infinity are refused; repeated
    object keys are allowed.
    """
    if text is None or text == "":
        return None, "malformed"
    try:
        value = _parsed(text, parse_constant=_refuse_constant, parse_int=str, parse_float=str)
    except ValueError:
        return None, "malformed"
    if isinstance(value, list):
        return len(value), "array"
    return None, "not_array"


class _Number(str):
    """A JSON number, as it was written."""


def _as_text(value: object) -> str:
    """The text of a JSON value: strings without quotes, anything else as JSON."""
    return str(value) if isinstance(value, str) else _as_json(value)


def _as_json(value: object) -> str:
    """JSON of a value nested to any depth, with numbers as they were written."""
    out: list[str] = []
    # What is still to be written, next one last: signs, and values.
    todo: list[tuple[bool, object]] = [(False, value)]
    while todo:
        is_sign, part = todo.pop()
        if is_sign or isinstance(part, _Number):
            out.append(str(part))
        elif isinstance(part, (dict, list)):
            inside: list[tuple[bool, object]] = []
            for item in part.items() if isinstance(part, dict) else part:
                inside.append((True, "," if inside else ""))
                if isinstance(part, dict):
                    inside.append((True, json.dumps(item[0], ensure_ascii=False) + ":"))
                inside.append((False, item[1] if isinstance(part, dict) else item))
            signs = "{}" if isinstance(part, dict) else "[]"
            todo += [(True, signs[1]), *reversed(inside), (True, signs[0])]
        else:
            out.append(json.dumps(part, ensure_ascii=False))
    return "".join(out)


def _declared(value: object, schema: T.StructType) -> dict[str, object]:
    """The declared fields of an object as text; other values have none of them."""
    found = value if isinstance(value, dict) else {}
    out: dict[str, object] = {}
    for field in schema:
        inner = found.get(field.name)
        if isinstance(field.dataType, T.StructType):
            out[field.name] = _declared(inner, field.dataType) if isinstance(inner, dict) else None
        else:
            out[field.name] = None if inner is None else _as_text(inner)
    return out


def json_elements(text: str, schema: T.StructType) -> list[str]:
    """Every element of a JSON array as a JSON object of the declared text fields.

    Numbers keep their own digits, however many. Half of a surrogate pair, as
    a cut-off emoji leaves it, is no character and becomes U+FFFD. A text that
    isn't a JSON array raises ValueError.
    """
    value = _parsed(text, parse_int=_Number, parse_float=_Number)
    if not isinstance(value, list):
        raise ValueError("a stored body must be a JSON array")
    return [SURROGATE.sub("\ufffd", json.dumps(_declared(element, schema), ensure_ascii=False)) for element in value]


def _body_by_body(batches: Iterator[pa.Array], answer: Callable[[str | None], object], kind: T.DataType) -> Iterator[pa.Array]:
    """The answer to every body, each handed on as soon as it is known."""
    for bodies in batches:
        for body in bodies:
            yield pa.array([answer(body.as_py())], to_arrow_type(kind))


def json_array_elements(content: Column | str, schema: T.StructType) -> Column:
    """``json_elements`` of a column, as an array of strings; NULL stays NULL."""

    kind = T.ArrayType(T.StringType())

    @F.arrow_udf(kind)
    def elements(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _body_by_body(bodies, lambda text: None if text is None else json_elements(text, schema), kind)

    return elements(F.col(content) if isinstance(content, str) else content)


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    names = {bool: "boolean", _Number: "number", str: "string", dict: "object", list: "array"}
    return names[type(value)]


def json_field_types(text: str) -> list[dict[str, object]]:
    """How often each key of the objects in a JSON array holds each type of value.

    Keys of objects inside those objects count too, with the outer key as
    ``parent``; nothing deeper does. A key repeated in an object counts once,
    with its last value.
    """
    plain = lambda found: {SURROGATE.sub("\ufffd", key): value for key, value in found.items()}
    objects = [plain(e) for e in _parsed(text, parse_int=_Number, parse_float=_Number) if isinstance(e, dict)]
    seen: Counter = Counter()
    for element in objects:
        for key, value in element.items():
            seen[None, key, _json_type(value)] += 1
            if isinstance(value, dict):
                seen.update((key, inner, _json_type(v)) for inner, v in plain(value).items())
    names = FIELD_TYPES.elementType.names
    return [dict(zip(names, (*found, n, len(objects)))) for found, n in seen.items()]


@F.arrow_udf(FIELD_TYPES)
def json_array_field_types(content: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``json_field_types`` of a column of JSON arrays."""
    return _body_by_body(content, json_field_types, FIELD_TYPES)


@F.arrow_udf(JSON_SHAPE)
def _json_shape_udf(content: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _body_by_body(content, lambda text: dict(zip(JSON_SHAPE.names, json_shape(text))), JSON_SHAPE)


def json_array_shape(content: Column | str) -> Column:
    """Struct ``<n_elements int, shape string>`` describing a JSON text."""
    c = F.col(content) if isinstance(content, str) else content
    return _json_shape_udf(c)
