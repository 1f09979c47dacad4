"""Column expressions that extract hosts and visible text from raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    decode,
    get,
    lit,
    lower,
    lpad,
    map_from_arrays,
    nullif,
    nvl,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    transform,
    unhex,
    when,
)

from shelfrank.llm.expressions import let

# Comments and non-rendered elements. If unclosed, they extend to the end, as in a browser.
HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template)\b.*?(?:</\1\s*>|\z))"
)
# Elements that begin or end a line.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol p pre section table td th title tr ul"
).split()
BLOCK_TAG_PATTERN = rf"(?i)</?(?:{'|'.join(BLOCK_ELEMENTS)})\b[^<>]*+>"
ANY_TAG_PATTERN = r"<[/!?]?[A-Za-z][^<>]*+>"
# Supported named character references. All numeric references are decoded as well.
HTML_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
    "copy": "©",
    "middot": "·",
    "ndash": "–",
    "mdash": "—",
    "hellip": "…",
}


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info, port or leading ``www.``; null if absent."""
    host_pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]+)"
    )
    return nullif(regexp_extract(lower(url), host_pattern, 1), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip markup and decode HTML entities, replacing block-level tags with line breaks."""
    text = regexp_replace(html, HIDDEN_CONTENT_PATTERN, "")
    text = regexp_replace(
        regexp_replace(text, BLOCK_TAG_PATTERN, "\n"), ANY_TAG_PATTERN, ""
    )

    def decode_part(part: Column, index: Column) -> Column:
        decoded = let(split(part, ";", 2), _decode_entity)
        return when(index == 0, part).otherwise(nvl(decoded, concat(lit("&"), part)))

    return array_join(transform(split(text, "&"), decode_part), "")


def _decode_entity(parts: Column) -> Column:
    """Decode ``[entity name, trailing text]`` to the character plus that text, or null if invalid."""
    name = parts[0]
    named_char = map_from_arrays(
        lit(list(HTML_ENTITIES)), lit(list(HTML_ENTITIES.values()))
    )[name]
    decimal = when(name.rlike(r"^#\d{1,7}\z"), substring(name, 2, 7))
    hexadecimal = when(
        name.rlike(r"^#[xX]\p{XDigit}{1,6}\z"), conv(name.substr(3, 6), 16, 10)
    )
    code_point = nvl(decimal, hexadecimal).cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    numeric_char = when(
        is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    return concat(nvl(named_char, numeric_char), get(parts, 1))
