"""Strict XML parsing with Arrow UDFs.

Spark's `from_xml` cannot be used to decide which files to quarantine: it accepts trailing content
after the root element and finds no fields in documents with a namespace prefix. These functions
only parse text into a tree; all casting, filtering and aggregation stays in Spark SQL.

Documents may start with a byte-order mark and whitespace. Namespace prefixes are ignored whether
or not they are declared, and malformed XML returns null.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import chain
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from canvass.session import limit_arrow_batch_size

# Pickle this small module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITESPACE = " \t\r\n"
PREAMBLE = "\N{BYTE ORDER MARK}" + WHITESPACE
TEXT_KEY = "#text"
JSON_FIELDS = "root_name string, json_text string"

# Convert results to Arrow after this many input characters; Python objects are several times larger.
_CHUNK_CHARS = 1 << 18
# Parse long documents in chunks of this size, as a tree is about ten times larger than its text.
_PART_CHARACTERS = 1 << 15

_Reader = Callable[[Iterator[Element]], object]


def parse_xml(text: str | Column, schema: str) -> Column:
    """Parse the children of the root element into a struct with the given DDL schema.

    Leaf values are decoded, trimmed strings. Array fields collect every element with a matching
    name; other fields use the last occurrence if the element is repeated.
    """
    struct_type = StructType.fromDDL(schema)
    field_spec = _build_field_spec(struct_type)
    return _apply_xml_udf(
        lambda parts: _read_fields(chain.from_iterable(parts), field_spec, {}),
        struct_type,
        text,
    )


def xml_to_json(text: str | Column) -> Column:
    """Convert XML to a struct of `root_name` and `json_text`, the full tree keyed by that name.

    Each element becomes a JSON object with its attributes under "@name", its text under "#text"
    and one array of children per tag name. Single and repeated children have the same structure,
    so one schema can read all documents.
    """
    return _apply_xml_udf(_to_json_fields, StructType.fromDDL(JSON_FIELDS), text)


def json_of(document: str) -> dict[str, str]:
    """Return the `xml_to_json` fields for an in-memory string, or an empty dict for invalid XML."""
    return _read_document(_to_json_fields, document) or {}


def count_elements(text: str | Column) -> Column:
    """A map from each element path, such as 'feedback/record', to its number of elements."""
    return _apply_xml_udf(_count_paths, DataType.fromDDL("map<string, bigint>"), text)


def _apply_xml_udf(
    reader: _Reader, return_type: DataType, text: str | Column
) -> Column:
    arrow_type = to_arrow_type(return_type)
    # Columns are not bound to a session, so callers using another session must set its limit.
    limit_arrow_batch_size(SparkSession.active())

    def read_xml(documents: pa.Array) -> pa.Array:
        batches = _read_in_batches(reader, documents)
        return pa.concat_arrays([pa.array(batch, arrow_type) for batch in batches])

    # Mark as nondeterministic so filter pushdown does not parse each document again.
    return arrow_udf(read_xml, return_type).asNondeterministic()(text)


def _read_in_batches(reader: _Reader, documents: pa.Array) -> Iterator[list]:
    """Yield small batches of results in input order, decoding one document at a time."""
    batch, char_count = [], 0
    for scalar in documents:
        document = scalar.as_py()
        batch.append(_read_document(reader, document))
        char_count += len(document or "")
        if char_count >= _CHUNK_CHARS:
            yield batch
            batch, char_count = [], 0
    yield batch


def _read_document(reader: _Reader, document: str | None) -> object:
    """Apply `reader` to a document's parsed parts, returning None if the XML is malformed."""
    document = (document or "").lstrip(PREAMBLE)
    for parser_factory in (XMLParser, _ParserWithoutNamespaces):
        with suppress(ParseError, ExpatError):
            return reader(_parts(document, parser_factory))
    return None


def _parts(document: str, parser_factory: Callable) -> Iterator[Element]:
    """Parse incrementally, yielding batches of the root's children wrapped in the root's tag.

    Parts are yielded in document order. The last is the root itself, with its text and attributes.
    Short documents yield only the root.
    """
    builder = TreeBuilder()
    # TreeBuilder only returns the root on close, so use a wrapper to access the partial tree.
    wrapper = builder.start("outer", {})
    parser = parser_factory(target=builder)
    for start in range(0, len(document), _PART_CHARACTERS):
        for root in wrapper:
            completed_part = Element(root.tag)
            completed_part.extend(root[:-1])
            del root[:-1]
            yield completed_part
        parser.feed(document[start : start + _PART_CHARACTERS])
    parser.close()
    yield wrapper[0]


class _ParserWithoutNamespaces:
    """Slower fallback parser that skips namespace processing to allow undeclared prefixes."""

    def __init__(self, target: TreeBuilder):
        parser, undefined_entities = ParserCreate(), []
        parser.StartElementHandler = lambda tag, attrs: target.start(
            tag.rpartition(":")[2], attrs
        )
        parser.EndElementHandler = lambda tag: target.end(tag.rpartition(":")[2])
        parser.CharacterDataHandler = target.data
        # By default, Expat skips external and undefined entities and silently drops their text.
        parser.ExternalEntityRefHandler = lambda *_: False
        parser.SkippedEntityHandler = lambda name, _: undefined_entities.append(name)
        self._parser = parser
        self._undefined_entities = undefined_entities

    def feed(self, text: str) -> None:
        self._parser.Parse(text, False)

    def close(self) -> None:
        self._parser.Parse("", True)
        if self._undefined_entities:
            raise ParseError(f"undefined entity {self._undefined_entities[0]}")


def _build_tree(parts: Iterator[Element]) -> Element:
    *earlier_parts, root = parts
    root[:0] = list(chain.from_iterable(earlier_parts))
    return root


def _to_json_fields(parts: Iterator[Element]) -> dict[str, str]:
    root = _build_tree(parts)
    return {"root_name": _local_name(root), "json_text": _render_json(root)}


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _build_field_spec(struct_type: StructType) -> dict:
    """Map each field name to `(is_array, nested_spec)`, where `nested_spec` is None for leaves."""
    field_spec = {}
    for field in struct_type:
        is_array = isinstance(field.dataType, ArrayType)
        value_type = field.dataType.elementType if is_array else field.dataType
        field_spec[field.name] = is_array, (
            _build_field_spec(value_type)
            if isinstance(value_type, StructType)
            else None
        )
    return field_spec


def _read_fields(children: Iterable[Element], field_spec: dict, fields: dict) -> dict:
    for child in children:
        name = child.tag if child.tag in field_spec else _local_name(child)
        if name not in field_spec:
            continue
        is_array, nested_spec = field_spec[name]
        if nested_spec is None:
            text = "".join(child.itertext()) if len(child) else child.text or ""
            value = text.strip(WHITESPACE)
        else:
            value = _read_fields(
                child, nested_spec, {} if is_array else fields.get(name, {})
            )
        if is_array:
            fields.setdefault(name, []).append(value)
        else:
            fields[name] = value
    return fields


def _render_json(root: Element) -> str:
    """Serialize a tree to JSON bottom-up, so deep nesting cannot overflow the stack."""
    quote = json.encoder.encode_basestring
    rendered = {}
    for element in reversed(list(root.iter())):
        members = [
            f"{quote('@' + name)}:{quote(value)}" for name, value in element.items()
        ]
        text = element.text or ""
        children = {}
        for child in element:
            text += child.tail or ""
            children.setdefault(_local_name(child), []).append(rendered.pop(child))
        if text.strip(WHITESPACE) or not children:
            members.append(f'"{TEXT_KEY}":{quote(text)}')
        for name, values in children.items():
            members.append(f"{quote(name)}:[{','.join(values)}]")
        rendered[element] = f"{{{','.join(members)}}}"
    return f"{{{quote(_local_name(root))}:{rendered[root]}}}"


def _count_paths(parts: Iterator[Element]) -> list[tuple[str, int]]:
    counts = Counter()
    for part in parts:
        counts[_local_name(part)] = 1
        stack = [(_local_name(part), part)]
        while stack:
            parent_path, parent = stack.pop()
            for child in parent:
                path = f"{parent_path}/{_local_name(child)}"
                counts[path] += 1
                if len(child):
                    stack.append((path, child))
    return list(counts.items())
