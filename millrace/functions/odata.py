"""Helpers for OData payloads: entity URLs, annotations and control fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.documents import JSON_STRING_PATTERN, Json
from millrace.functions.values import bind, struct_of

# Name prefixes of metadata fields: control fields in OData v2, annotations in v4.
CONTROL_FIELD_PREFIX = "__"
ANNOTATION_PATTERN = '[^"@]*@'

_LITERAL_PATTERN = r"(?:'(?:[^']++|'')*+'|[^',()]++)"
_KEY_PAIR_PATTERN = rf"\w++={_LITERAL_PATTERN}"


def extract_key_from_url(url: Column, key: str) -> Column:
    """Extract a key's value as a string from a URL ending like ``Stock(Plant='O''Neil',ItemNo=7)``."""
    pattern = rf"\((?:{_KEY_PAIR_PATTERN},)*?{re.escape(key)}=({_LITERAL_PATTERN})(?:,{_KEY_PAIR_PATTERN})*+\)\z"
    literal = F.regexp_extract(url, pattern, 1)
    unquoted = F.replace(
        F.regexp_extract(literal, r"(?s)^'(.*)'\z", 1), F.lit("''"), F.lit("'")
    )
    return F.when(literal.startswith("'"), unquoted).when(literal != "", literal)


def entity_fields(entity: Json, exclude_pattern: str) -> Column:
    """Return an entity's data fields as ``map<string,variant>``.

    Fields whose name starts with a match of ``exclude_pattern`` and unexpanded navigation links
    (``__deferred``) are excluded.
    """
    return F.map_filter(
        entity.members(),
        lambda name, value: ~name.rlike(f"^{exclude_pattern}")
        & ~Json(value)["__deferred"].exists(),
    )


def entity_json(entity: Json, exclude_pattern: str) -> Column:
    """Serialize :func:`entity_fields` to JSON, also filtering nested objects and array elements.

    Column expressions cannot recurse, so the JSON is tokenized and scanned from left to right.
    """
    control_key_pattern = f'(?="{exclude_pattern}){JSON_STRING_PATTERN}:'
    metadata_pattern = rf'{control_key_pattern}(?:[\[{{]|{JSON_STRING_PATTERN}|[^,}}]++)|{JSON_STRING_PATTERN}:\{{(?="__deferred":)'
    token_pattern = (
        rf',?(?:{metadata_pattern})|{JSON_STRING_PATTERN}|[\[\]{{}},]|[^"\[\]{{}},]++'
    )

    def scan_token(state: Column, token: Column) -> Column:
        """Advance the scan, adding each excluded field's ``[start, end)`` positions to ``cuts``."""
        is_excluded = (state["depth"] > 0) | token.rlike(f"^,?{JSON_STRING_PATTERN}:")
        is_opening = F.right(token, F.lit(1)).isin("[", "{")
        is_closing = token.isin("]", "}")
        depth_delta = is_opening.cast("int") - is_closing.cast("int")
        depth = F.when(is_excluded, state["depth"] + depth_delta).otherwise(0)
        pos = state["place"]
        new_bounds = F.array(
            F.when(state["depth"] == 0, pos), F.when(depth == 0, pos + 1)
        )
        bounds = F.when(
            is_excluded, F.concat(state["cuts"], F.array_compact(new_bounds))
        )
        return struct_of(
            place=pos + 1, depth=depth, cuts=bounds.otherwise(state["cuts"])
        )

    def drop_excluded_tokens(tokens: Column) -> Column:
        def slice_tokens(bounds: Column) -> Column:
            indices = F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2))
            return F.transform(
                indices, lambda i: F.slice(tokens, bounds[i], bounds[i + 1] - bounds[i])
            )

        initial_state = struct_of(place=F.lit(1), depth=F.lit(0), cuts=F.lit([1]))
        bounds = F.aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda acc: F.array_append(acc.cuts, acc.place),
        )
        return F.flatten(bind(bounds, slice_tokens))

    def join_tokens(tokens: Column) -> Column:
        """Concatenate tokens, dropping the comma left by removing an object's first field."""
        filtered = F.filter(
            tokens, lambda token, i: (token != ",") | (F.get(tokens, i - 1) != "{")
        )
        return F.array_join(filtered, "")

    text = Json(F.to_variant_object(entity_fields(entity, exclude_pattern))).json()
    return bind(
        bind(F.regexp_extract_all(text, F.lit(token_pattern), 0), drop_excluded_tokens),
        join_tokens,
    )
