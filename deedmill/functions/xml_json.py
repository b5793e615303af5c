"""Convert arbitrary XML to JSON strings. Runs in Python because ``from_xml`` requires a schema."""

import sys
from collections.abc import Iterator
from contextlib import suppress
from json.encoder import encode_basestring as quoted
from xml.etree.ElementTree import (
    Element,
    ParseError,
    SubElement,
    TreeBuilder,
    fromstring,
)
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = " \t\n\r"
_INDENT = "    "
# The newline and indentation before an item in a typical document.
ITEM_LINE_PREFIX = "\n" + 5 * _INDENT
# Placeholder for items from later pages. NUL cannot occur in valid XML.
_ITEMS_PLACEHOLDER = "\0"
# Flush a batch to Spark once its documents total this many characters.
_MAX_BATCH_CHARS = 2**20

# Serialized JSON, or a pending element with its line prefix (newline and indentation).
_JsonPart = str | tuple[Element, str]


def _parse_root(xml: str) -> Element:
    """Parse the root element, keeping namespace prefixes that the faster ``fromstring`` expands."""
    if "xmlns" not in xml and "xml:" not in xml:
        with suppress(ParseError):
            return fromstring(xml)
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(xml, True)
    return builder.close()


def _serialize_value(element: Element, indent: str) -> _JsonPart:
    if len(element) or element.keys():
        return element, indent
    content = (element.text or "").strip(_WHITESPACE)
    return quoted(content) if content else "null"


def _serialize_object(element: Element, indent: str) -> list[_JsonPart]:
    """Serialize one level of an element that has attributes or children."""
    member_indent = indent + _INDENT
    array_indent = indent + 2 * _INDENT
    # XML names cannot contain characters that need escaping in JSON.
    leaves = {
        child.tag: (
            quoted(text) if (text := (child.text or "").strip(_WHITESPACE)) else "null"
        )
        for child in element
        if not (len(child) or child.tail or child.keys())
    }
    # Fast path: a typical item contains only leaf elements with unique tags.
    if len(leaves) == len(element) and not (element.text or element.keys()):
        members = ",".join(
            [f'{member_indent}"{name}": {text}' for name, text in leaves.items()]
        )
        return [f"{{{members}{indent}}}"]

    content, children_by_tag = element.text or "", {}
    for child in element:
        children_by_tag.setdefault(child.tag, []).append(child)
        content += child.tail or ""
    parts = [
        f',{member_indent}"@{name}": {quoted(text)}' for name, text in element.items()
    ]
    for name, children in children_by_tag.items():
        if len(children) == 1:
            parts += f',{member_indent}"{name}": ', _serialize_value(
                children[0], member_indent
            )
        else:
            parts.append(f',{member_indent}"{name}": [')
            for child in children:
                parts += array_indent, _serialize_value(child, array_indent), ","
            parts[-1] = member_indent + "]"
    if content := content.strip(_WHITESPACE):
        parts.append(f',{member_indent}"#text": {quoted(content)}')
    return ["{" + parts[0].removeprefix(","), *parts[1:], indent + "}"]


def _element_to_json(element: Element, indent: str) -> str:
    """Serialize an element to JSON, using an explicit stack to support any nesting depth."""
    chunks = []
    stack = [iter([_serialize_value(element, indent)])]
    while stack:
        for part in stack[-1]:
            if isinstance(part, tuple):
                stack.append(iter(_serialize_object(*part)))
                break
            chunks.append(part)
        else:
            stack.pop()
    return "".join(chunks)


def _document_to_json(root: Element) -> str:
    wrapper = Element("document")
    wrapper.append(root)
    return _element_to_json(wrapper, "\n")


def _convert(xml: str | None) -> str | None:
    try:
        return _document_to_json(_parse_root(xml or ""))
    except expat.ExpatError:
        return None


def _converted(bodies: pa.Array) -> Iterator[pa.Array]:
    """Yield JSON documents in order, in small batches, as they use far more memory than the XML."""
    documents, batch_chars = [], 0
    for body in bodies:
        documents.append(_convert(body.as_py()))
        batch_chars += len(documents[-1] or "")
        if batch_chars >= _MAX_BATCH_CHARS:
            yield pa.array(documents, pa.string())
            documents, batch_chars = [], 0
    if documents:
        yield pa.array(documents, pa.string())


def page_to_json_fragment(xml: str, page_no: int, has_more_items: bool) -> str:
    """Convert one page of a paginated fetch to a JSON fragment; see :func:`join_pieces`.

    The first page produces a complete document, with a placeholder after its last item if
    ``has_more_items`` is true. Later pages produce only their items.
    """
    root = _parse_root(xml)
    if page_no > 1:
        items = root.iterfind("body/items/item")
        return "".join(
            f",{ITEM_LINE_PREFIX}{_element_to_json(item, ITEM_LINE_PREFIX)}"
            for item in items
        )
    if has_more_items:
        SubElement(root.findall("body/items[item]")[-1], "item").text = (
            _ITEMS_PLACEHOLDER
        )
    return _document_to_json(root)


def join_pieces(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Stream a fetch's page fragments as one JSON document without buffering all of it."""
    prefix, placeholder, suffix = next(pieces).partition(
        quoted(_ITEMS_PLACEHOLDER).encode()
    )
    if placeholder:
        prefix, _, indent = prefix.rpartition(b",")
        yield prefix
        yield from (
            piece.replace(ITEM_LINE_PREFIX.encode(), indent) for piece in pieces
        )
        yield suffix
    else:
        yield prefix


def xml_to_json(xml: Column) -> Column:
    """Convert XML to indented JSON, returning null for malformed XML.

    Leaf elements become strings (null if blank) and repeated children become arrays. Attributes
    are stored under ``@name`` keys, and text alongside attributes or children under ``#text``.
    """

    @arrow_udf("string")
    def to_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            yield from _converted(bodies)

    return to_json(xml)
