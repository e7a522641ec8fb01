"""Typed access to JSON documents with no fixed schema, built on Spark's VARIANT type.

A document is parsed once and then traversed in binary form. Keys are case-sensitive. Missing keys,
structural mismatches and failed type conversions all return null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import scalars, times
from millrace.functions.values import bind, struct_of

# VARIANT normalizes 1.50, 1e3, -0 and very long numbers. In documents with such values, all numbers
# except plain integers are parsed as strings prefixed with this sentinel, a Unicode noncharacter
# reserved for internal use. Strings that already start with it are escaped by doubling it.
_SENTINEL = "\ufdd0"
_JSON_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
JSON_STRING_PATTERN = f'"{_JSON_STRING_TAIL_PATTERN}'
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?=[-\d])(?:-0(?![.\d])|-?\d++(?:\.\d++(?<=0)|(?:\.\d++)?+[eE])|[-.\d]{38})"
_NEXT_NUMBER_TO_TAG_PATTERN = (
    rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN}|(?!-0)-?\d{{1,37}}+(?![.eE\d]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_SENTINEL_COLLISION_PATTERN = (
    rf'"(?<!\\")(?=(?:{_SENTINEL}|\\u(?i:fdd0)){_JSON_STRING_TAIL_PATTERN}(?!\s*+:))'
)
_TAGGED_VALUE_PATTERN = rf'(?<!\\)(?:"{_SENTINEL}([-\d][^"\\]*+)"|("){_SENTINEL}({_SENTINEL}{_JSON_STRING_TAIL_PATTERN}))(?!:)'

# Spark's parser rejects string values longer than this, and documents over 128 MiB.
MAX_TEXT_CHARS = 20_000_000


def parse_document(text: Column) -> Column:
    """Parse text into a variant for :class:`Json`; null unless it is a single valid JSON value."""
    return read_document(text, Json.variant)


def read_document(text: Column, extract: Callable[[Json], Column]) -> Column:
    """Parse JSON and apply ``extract`` without copying the rest of the document; null if malformed.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in
    an array with a sentinel, which is the second element only if nothing else follows the value.

    A rejected document that is not truncated and exceeds ``MAX_TEXT_CHARS`` may be valid but too
    large to parse. It fails the job so that its records are not silently dropped as malformed.
    """
    may_contain_sentinel = (
        text.contains(_SENTINEL) | text.contains(r"\uf") | text.contains(r"\uF")
    )
    escaped = F.when(
        may_contain_sentinel,
        F.regexp_replace(text, _SENTINEL_COLLISION_PATTERN, f'"{_SENTINEL}'),
    )
    wrapped = F.concat(F.lit("["), escaped.otherwise(text), F.lit(f',"{_SENTINEL}"]'))
    tagged = F.when(
        wrapped.rlike(_LOSSY_NUMBER_PATTERN),
        F.regexp_replace(wrapped, _NEXT_NUMBER_TO_TAG_PATTERN, f'$1"{_SENTINEL}$2"'),
    ).otherwise(wrapped)
    may_be_too_large = (F.length(text) > MAX_TEXT_CHARS) & text.rlike(r"[\]}]\s*+\z")
    size_error = F.raise_error(
        f"cannot parse a JSON document of over {MAX_TEXT_CHARS} characters"
    )

    def validate_and_extract(parsed: Column) -> Column:
        is_fully_parsed = Json(parsed)[1].cast("string") == _SENTINEL
        return F.when(is_fully_parsed, extract(Json(parsed)[0])).when(
            may_be_too_large, size_error
        )

    return bind(F.try_parse_json(tagged), validate_and_extract)


class Json:
    """Path accessor for a parsed document: ``Json("record")["items"][0]["price"].decimal()``."""

    def __init__(self, document: Column | str, path: str = "$"):
        self._document = F.col(document) if isinstance(document, str) else document
        self._path = path

    def __getitem__(self, segment: str | int) -> Json:
        quote = "" if isinstance(segment, int) else "'" if '"' in segment else '"'
        return Json(self._document, f"{self._path}[{quote}{segment}{quote}]")

    def at(self, *segments: str | int) -> Json:
        return self[segments[0]].at(*segments[1:]) if segments else self

    def cast(self, data_type: str) -> Column:
        """Cast the value to a DDL type using Spark's lenient cast rules."""
        return F.try_variant_get(self._document, self._path, data_type)

    def variant(self) -> Column:
        return self._document if self._path == "$" else self.cast("variant")

    def exists(self) -> Column:
        """Check if the path exists, even if its value is a JSON null."""
        return self.variant().isNotNull()

    def is_null(self) -> Column:
        """Check if the value is missing or a JSON null."""
        value = self.variant()
        return value.isNull() | F.is_variant_null(value)

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_container(self) -> Column:
        return F.schema_of_variant(self.variant()).contains("<")

    def is_text(self) -> Column:
        is_string = F.schema_of_variant(self.variant()) == "STRING"
        return is_string & ~self._is_marked_number()

    def kind(self) -> Column:
        """Return ``object``, ``array``, ``boolean``, ``string`` or ``number``; null for nulls."""
        is_tagged_number = self._is_marked_number()
        return bind(
            F.schema_of_variant(self.variant()),
            lambda schema: F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "BOOLEAN", "boolean")
            .when((schema == "STRING") & ~is_tagged_number, "string")
            .when(schema != "VOID", "number"),
        )

    def or_else(self, fallback: Json) -> Json:
        """Return this value, or ``fallback`` if it is missing or null."""
        return Json(
            F.when(self.is_null(), fallback.variant()).otherwise(self.variant())
        )

    def overriding(self, fallback: Json) -> Json:
        """Return this value, or ``fallback`` if it is missing. A JSON null is preserved."""
        return Json(F.coalesce(self.variant(), fallback.variant()))

    def text(self) -> Column:
        """Return a scalar as a string in its original format; null for arrays and objects."""
        return F.when(~self.is_container(), self._spelling())

    def long(self) -> Column:
        """Convert a number or numeric string to a long, truncating towards zero."""
        return scalars.to_long(self._spelling())

    def integer(self) -> Column:
        """Like :meth:`long`, but return null for strings with a fraction or exponent."""
        return F.when(self.is_text(), scalars.whole_number(self._spelling())).otherwise(
            self.long()
        )

    def double(self) -> Column:
        return scalars.to_double(self._spelling())

    def decimal(self, precision: int = 18, scale: int = 2) -> Column:
        return scalars.to_decimal(self._spelling(), precision, scale)

    def boolean(self) -> Column:
        """Parse ``true`` or ``false``, quoted or unquoted, as a boolean."""
        return self._truth({"true": True, "false": False})

    def flag(self) -> Column:
        """Like :meth:`boolean`, but also accept ``1`` and ``0``, quoted or unquoted."""
        return self._truth({"true": True, "false": False, "1": True, "0": False})

    def timestamp(self) -> Column:
        return times.iso_timestamp(self.cast("string"))

    def date(self) -> Column:
        return times.parse_iso_date(self.cast("string"))

    def json(self) -> Column:
        """Serialize to compact JSON with sorted keys and unescaped non-ASCII; null for nulls."""
        compact = F.regexp_replace(
            F.to_json(self.variant()), _TAGGED_VALUE_PATTERN, "$1$2$3"
        )
        return F.when(~self.is_null(), compact)

    def rendered(self) -> Column:
        """Render any value as a string: scalars as :meth:`text`, containers as :meth:`json`."""
        return F.when(self.is_container(), self.json()).otherwise(self._spelling())

    def elements(self) -> Column:
        """Return an array as ``array<variant>``; null for other types."""
        return self.cast("array<variant>")

    def members(self) -> Column:
        """Return an object as ``map<string,variant>``; null for other types."""
        return self.cast("map<string,variant>")

    def each(self, extract: Callable[[Json], Column]) -> Column:
        """Apply ``extract`` to each array element, preserving order."""
        return F.transform(self.elements(), lambda element: extract(Json(element)))

    def texts(self, **keys: str) -> Column:
        """Project the given keys into a struct of strings; null for an empty object."""
        fields = {name: self[key].text() for name, key in keys.items()}
        return F.when(F.size(self.members()) > 0, struct_of(**fields))

    def first_with(self, key: str, value: str) -> Json:
        """Return the first array element whose ``key`` field equals the string ``value``."""
        matches = F.filter(
            self.elements(), lambda item: Json(item)[key].cast("string") == value
        )
        return Json(F.get(matches, 0))

    def _spelling(self) -> Column:
        return strip_sentinels(self.cast("string"))

    def _is_marked_number(self) -> Column:
        return F.left(self.cast("string"), F.lit(2)).rlike(
            f"^{_SENTINEL}[^{_SENTINEL}]"
        )

    def _truth(self, literals: Mapping[str, bool]) -> Column:
        lookup = F.map_from_arrays(
            F.lit(list(literals)), F.lit(list(literals.values()))
        )
        return F.try_element_at(lookup, self.cast("string"))


def strip_sentinels(text: Column) -> Column:
    """Remove the sentinel prefix from a scalar cast to string, restoring its original text."""
    return F.substring(text, text.startswith(_SENTINEL).cast("int") + 1, 2**31 - 1)
