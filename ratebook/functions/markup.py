"""Column expressions for extracting links from HTML."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

_SPACE = r" \t\n\f\r"
_VALUE = rf"""(?:[{_SPACE}]*+=[{_SPACE}]*+(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+))?+"""
_ATTRIBUTE = rf"[{_SPACE}/]++|[^{_SPACE}/>][^{_SPACE}/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?=[{_SPACE}/>])(?:{_ATTRIBUTE})*+"

# Constructs that can follow "<": a comment, a script or style element, an anchor, another tag or
# a declaration. Each is consumed in full, so link-like text inside it is skipped. Possessive
# quantifiers keep matching linear on long or malformed pages.
_MARKUP_PATTERNS = (
    r"!--(?:-?>|.*?(?:--!?>|\z))",
    rf"(script|style){_ATTRIBUTES}.*?(?:</\1(?=[{_SPACE}/>])|\z)",
    rf"a(?={_ATTRIBUTES}>)(?:(href(?=[{_SPACE}/>=]){_VALUE})|{_ATTRIBUTE})*+",
    rf"/?[a-z][^{_SPACE}/>]*+(?:{_ATTRIBUTE})*+",
    r"[!?/][^>]*+",
)
_MARKUP = f"<(?is:{'|'.join(_MARKUP_PATTERNS)})"
_LAST_HREF_GROUP = 2
_HREF_VALUE = rf"""(?is)^href(?:[{_SPACE}]*+=[{_SPACE}]*+(?:"(.*)"|'(.*)'|(.*)))?\z"""

# A name followed by "=" is a query parameter, not an entity, so it misses the entity lookup.
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+[;=]?|[^&]++"

# Spark map lookups are linear scans, so put the most common entity in URLs first.
_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in ({"amp;": "&"} | html5).items()}
)

# HTML interprets character references 128-159 as Windows-1252 bytes, where defined.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_C1_REPLACEMENTS = "".join(
    control.encode("latin-1").decode("windows-1252", "ignore") or control
    for control in _C1_CONTROLS
)


def link_targets(html: Column | str) -> Column:
    """Extract each anchor's decoded ``href`` in order, skipping comments, scripts and styles."""
    href_attrs = array_remove(
        regexp_extract_all(html, lit(_MARKUP), _LAST_HREF_GROUP), ""
    )
    hrefs = transform(
        href_attrs, lambda text: regexp_replace(text, _HREF_VALUE, "$1$2$3")
    )
    return transform(hrefs, decode_entities)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities as browsers do inside an attribute value."""
    entity_map = from_json(lit(_ENTITIES), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(coalesce(try_element_at(entity_map, token), token))
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, "^&#0*([0-9]{1,7});?$", 1)
    hexadecimal = conv(
        regexp_extract(entity, "^&#[xX]0*([0-9a-fA-F]{1,6});?$", 1), 16, 10
    )
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    # Spark's chr() is limited to 255, so decode the code point as UTF-32 with a byte order mark.
    encoded = unhex(format_string("0000FEFF%08X", code_point))
    character = translate(decode(encoded, "UTF-32"), _C1_CONTROLS, _C1_REPLACEMENTS)
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")
