"""Arrow-batched XML helpers for what Spark's XPath functions cannot do safely.

Spark's ``xpath*`` functions fail the whole query on a malformed document
and ignore namespaces, so well-formedness checks, namespace-aware path
tests, element serialization and tree walks run here, in pandas UDFs over
Arrow batches, with the standard library's expat-based parsers.  Each
document is handled on its own inside the task that holds it.

Paths use the ElementTree subset of XPath: child steps, ``//``
descendants, ``*``, ``[@a]``, ``[@a='v']``, ``[tag]``, ``[tag='v']`` and
``[n]`` predicates, prefixed names bound through ``namespaces``, and a
final ``text()`` or ``@name`` step.  Boolean tests take any XPath 1.0
expression.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections.abc import Mapping, Sequence
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Result types as objects: module-level UDFs must not need a session to parse a type string.
_STR = StringType()
_LEAVES = ArrayType(StructType([StructField("path", _STR), StructField("text", _STR)]))
_FEED = StructType([
    StructField("is_feed", BooleanType()),
    StructField("title", _STR),
    StructField("entries", ArrayType(StructType([StructField("title", _STR), StructField("entry", _STR)]))),
])
_LISTED = ArrayType(StructType([StructField("entry_id", _STR), StructField("title", _STR)]))
_JSON_RESULT = StructType([StructField("json", _STR), StructField("error", _STR)])
_XML_RESULT = StructType([StructField("xml", _STR), StructField("error", _STR)])


def parse(text: str | None):
    """The root element of a well-formed document, else None.

    The text is already decoded, so an encoding that it declares is not used.
    """
    return None if text is None else parse_error(text)[0]


def parse_error(text: str) -> tuple:
    """The root element of a document and None, or None and why the text is no document."""
    try:
        return ET.fromstring(text), None
    except (ET.ParseError, ValueError) as error:
        return None, str(error)


def local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if tag.startswith("{") else tag


_TAIL = re.compile(r"^(.*?)/(text\(\)|@[\w:.-]+)$")


def select(root, path: str, namespaces: Mapping[str, str] | None = None) -> list:
    """Nodes selected by ``path`` (elements, text values or attribute values)."""
    ns = dict(namespaces or {})
    tail = None
    m = _TAIL.match(path)
    if m:
        path, tail = m.group(1), m.group(2)
    wrapper = ET.Element("_document")
    wrapper.append(root)
    if path.startswith("//"):
        rel = ".//" + path[2:]
    elif path.startswith("/"):
        rel = path[1:]
    else:
        rel = ".//" + path
    found = wrapper.findall(rel, ns) if rel else [root]
    if tail == "text()":
        return [e.text for e in found if e.text is not None]
    if tail:
        name = tail[1:]
        if ":" in name:
            prefix, local = name.split(":", 1)
            name = "{%s}%s" % (ns.get(prefix, ""), local)
        return [e.get(name) for e in found if e.get(name) is not None]
    return found


@pandas_udf(BooleanType())
def well_formed(texts: pd.Series) -> pd.Series:
    """True for well-formed XML documents, False otherwise (NULL for NULL)."""
    return texts.map(lambda t: None if t is None else parse(t) is not None)


_QNAME = re.compile(r"""("[^"]*"|'[^']*')|(?<![\w.-])([^\W\d][\w.-]*):(?!:)([\w*])""")


def _plain_names(expr: str, namespaces: Mapping[str, str]) -> str:
    """``expr`` with ``prefix:name`` written as ``prefix..name``, as :func:`_plain_xml` names elements."""

    def plain(m: re.Match) -> str:
        if m.group(1):
            return m.group(1)
        if m.group(2) not in namespaces:
            raise ValueError(f"no namespace is given for the prefix {m.group(2)!r} in {expr!r}")
        if m.group(3) == "*":
            raise ValueError(f"{m.group(2)}:* is not supported in {expr!r}")
        return f"{m.group(2)}..{m.group(3)}"

    return _QNAME.sub(plain, expr)


def _plain_xml(text: str | None, prefixes: Mapping[str, str]) -> str | None:
    """A well-formed document without namespaces, entities or a document type; None for other text.

    Names in a namespace of ``prefixes`` (URI to prefix) become ``prefix..name``,
    those in any other namespace ``..name`` behind an underscore, which no
    expression names.
    """
    if text is None:
        return None
    parser, out = expat.ParserCreate(namespace_separator="}"), []

    def name(full: str) -> str:
        uri, found, local = full.rpartition("}")
        return f"{prefixes.get(uri, '_')}..{local}" if found else local

    def start(tag: str, attributes: dict[str, str]) -> None:
        out.append("<" + name(tag) + "".join(f" {name(k)}={quoteattr(v)}" for k, v in attributes.items()) + ">")

    parser.StartElementHandler = start
    parser.EndElementHandler = lambda tag: out.append(f"</{name(tag)}>")
    parser.CharacterDataHandler = lambda s: out.append(escape(s, {"\r": "&#13;"}))
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, ValueError):
        return None
    return "".join(out)


def xpath_test(body: Column, expr: str, namespaces: Mapping[str, str] | None = None) -> Column:
    """Truth of an XPath 1.0 expression per document; NULL for malformed or non-XML bodies.

    Spark's XPath engine evaluates the expression, with all operators and
    functions, on a copy of the document whose names carry the prefixes of
    ``namespaces``.  An expression that is no XPath fails the query.
    """
    prefixes = {uri: prefix for prefix, uri in (namespaces or {}).items()}

    @pandas_udf(StringType())
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _plain_xml(t, prefixes))

    return F.xpath_boolean(plain(body), F.lit(_plain_names(expr, namespaces or {})))


_ATTRIBUTE_SIGNS = {'"': "&quot;", "\r": "&#13;", "\n": "&#10;", "\t": "&#9;"}


def _serialized(text: str, wanted: set[int]) -> list[str]:
    """The elements with the numbers ``wanted``, in document order, as XML text of their own.

    Namespaces in scope that an element doesn't declare are added to it.  The
    document is read as a stream of events with a stack of open elements, so its
    depth doesn't matter.
    """
    parser = expat.ParserCreate("utf-8")
    parser.ordered_attributes = parser.buffer_text = True
    out: list[str] = []
    open_elements: list[tuple[int, dict[str, str], bool]] = []  # place in out, namespaces in scope, is wanted
    found: list[tuple[int, str]] = []  # place in out, declarations to add
    ends: dict[int, int] = {}
    count, in_cdata = 0, False

    def attributes(pairs) -> str:
        return "".join(f' {name}="{escape(value, _ATTRIBUTE_SIGNS)}"' for name, value in pairs)

    def start(tag: str, flat: list[str]) -> None:
        nonlocal count
        pairs = list(zip(flat[::2], flat[1::2]))
        own = {k: v for k, v in pairs if k == "xmlns" or k.startswith("xmlns:")}
        scope = open_elements[-1][1] if open_elements else {}
        inherited = {k: v for k, v in scope.items() if k not in own}
        open_elements.append((len(out), {**scope, **own} if own else scope, count in wanted))
        if count in wanted:
            found.append((len(out), attributes(inherited.items())))
        count += 1
        out.append(f"<{tag}" + attributes([*own.items(), *(p for p in pairs if p[0] not in own)]))
        out.append("/>")

    def end(tag: str) -> None:
        place, _, kept = open_elements.pop()
        if len(out) > place + 2:
            out[place + 1] = ">"
            out.append(f"</{tag}>")
        if kept:
            ends[place] = len(out)

    def cdata(opens: bool) -> None:
        nonlocal in_cdata
        in_cdata = opens
        out.append("<![CDATA[" if opens else "]]>")

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = lambda data: out.append(data if in_cdata else escape(data))
    parser.StartCdataSectionHandler, parser.EndCdataSectionHandler = lambda: cdata(True), lambda: cdata(False)
    parser.CommentHandler = lambda data: out.append(f"<!--{data}-->")
    parser.ProcessingInstructionHandler = lambda target, data: out.append(f"<?{target} {data}?>")
    parser.Parse(text, True)
    return [out[place] + declared + "".join(out[place + 1 : ends[place]]) for place, declared in found]


def _nodes(text: str, root, path: str, ns: Mapping[str, str]) -> list[str]:
    selected = select(root, path, ns)
    if not selected or not hasattr(selected[0], "tag"):
        return ["" if v is None else str(v) for v in selected]
    chosen = {id(e) for e in selected}
    return _serialized(text, {i for i, e in enumerate(root.iter()) if id(e) in chosen})


def xpath_nodes(body: Column, expr: str, namespaces: Mapping[str, str] | None = None) -> Column:
    """Selected nodes of each document in document order: elements serialized, others as text.

    NULL for malformed or non-XML bodies.
    """
    ns = dict(namespaces or {})

    @pandas_udf(ArrayType(_STR))
    def run(texts: pd.Series) -> pd.Series:
        def one(t):
            root = parse(t)
            return None if root is None else _nodes(t, root, expr, ns)

        return texts.map(one)

    return run(body)


def outer_texts(text: str | None, tag: str) -> list[str]:
    """Exact source text of each outermost element named ``tag`` (local name), in text order.

    A plain scan of start and end tags that keeps count of nesting, so it
    never fails on malformed text; an unclosed element yields nothing.
    """
    if text is None:
        return []
    pattern = re.compile(
        r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<(/?)(?:[\w.-]+:)?" + re.escape(tag)
        + r"""(?=[\s/>])((?:"[^"]*"|'[^']*'|[^>"'])*?)(/?)>""", re.S
    )
    out, depth, start = [], 0, None
    for m in pattern.finditer(text):
        if m.group().startswith("<!"):
            continue
        closing, selfclose = m.group(1) == "/", m.group(3) == "/"
        if closing:
            if depth > 0:
                depth -= 1
                if depth == 0:
                    out.append(text[start:m.end()])
        elif selfclose:
            if depth == 0:
                out.append(text[m.start():m.end()])
        else:
            if depth == 0:
                start = m.start()
            depth += 1
    return out


def outer_elements(body: Column, tag: str) -> Column:
    """Column form of :func:`outer_texts`."""

    @pandas_udf(ArrayType(_STR))
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: outer_texts(t, tag))

    return run(body)


_START_TAG = re.compile(rb"""<(?:"[^"]*"|'[^']*'|[^>"'])*>""")


def sources_at(text: str, path: Sequence[str]) -> list[str]:
    """Exact source text of the elements of a well-formed document that a path of names leads to.

    Names are those of the elements from the root on, each as ``{namespace}name``
    or ``name``.
    """
    data, names = text.encode("utf-8", "surrogatepass"), [name.removeprefix("{") for name in path]
    parser = expat.ParserCreate("utf-8", "}")
    out: list[str] = []
    depth = matched = begin = 0

    def start(tag: str, _) -> None:
        nonlocal depth, matched, begin
        if matched == depth < len(names) and tag == names[depth]:
            matched += 1
            begin = parser.CurrentByteIndex
        depth += 1

    def end(_) -> None:
        nonlocal depth, matched
        if matched == depth == len(names):
            tag = _START_TAG.match(data, begin)
            stop = tag.end() if tag and tag.group().endswith(b"/>") else data.index(b">", parser.CurrentByteIndex) + 1
            out.append(data[begin:stop].decode("utf-8", "replace"))
        depth -= 1
        matched = min(matched, depth)

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(data, True)
    return out


ATOM_NS = "http://www.w3.org/2005/Atom"


def _feed_path(root) -> list[str] | None:
    """The names that lead to the items of an RSS document or the entries of an Atom document; None for any other."""
    if root is None:
        return None
    if root.tag == "rss":
        return ["rss", "channel", "item"]
    if root.tag in ("feed", "{%s}feed" % ATOM_NS):
        return [root.tag, root.tag[: -len("feed")] + "entry"]
    return None


def _child_text(element, name: str) -> str | None:
    child = element.find(name)
    return None if child is None else "".join(child.itertext())


@pandas_udf(_FEED)
def feed_items(texts: pd.Series) -> pd.DataFrame:
    """RSS items or Atom entries of each feed document, with their titles and source text."""
    is_feed, titles, entries = [], [], []
    for t in texts:
        root = parse(t)
        path = _feed_path(root)
        is_feed.append(path is not None)
        if path is None:
            titles.append(None)
            entries.append(None)
            continue
        title = path[-1].removesuffix("entry") + "title" if path[0] != "rss" else "title"
        titles.append(_child_text(root, title if path[0] != "rss" else "channel/title"))
        entries.append([
            {"title": _child_text(item, title), "entry": source}
            for item, source in zip(root.findall("/".join(path[1:])), sources_at(t, path), strict=True)
        ])
    return pd.DataFrame({"is_feed": is_feed, "title": titles, "entries": entries})


@pandas_udf(_LISTED)
def feed_listing(texts: pd.Series) -> pd.Series:
    """Identifier and title of each entry of a feed document; NULL for other texts.

    An Atom entry is known by its ``id``, an RSS item by its ``guid`` or, where
    that is absent or empty, its ``link``.  Entries without either are left out.
    """

    def one(t):
        root = parse(t)
        path = _feed_path(root)
        if path is None:
            return None
        space = path[-1].removesuffix("entry") if path[0] != "rss" else ""
        keys = ("guid", "link") if path[0] == "rss" else (f"{space}id",)
        found = []
        for item in root.findall("/".join(path[1:])):
            known = (text.strip() for text in (_child_text(item, key) or "" for key in keys))
            entry_id = next(filter(None, known), None)
            if entry_id:
                found.append({"entry_id": entry_id, "title": _child_text(item, f"{space}title")})
        return found

    return texts.map(one)


@pandas_udf(_LEAVES)
def leaves(texts: pd.Series) -> pd.Series:
    """Text-only elements of each well-formed document: dotted local-name path and trimmed text."""

    def one(t):
        root = parse(t)
        if root is None:
            return None
        out, waiting = [], [(root, local_name(root.tag))]
        while waiting:
            e, path = waiting.pop()
            if len(e):
                waiting += [(child, f"{path}.{local_name(child.tag)}") for child in reversed(e)]
            elif text := (e.text or "").strip():
                out.append({"path": path, "text": text})
        return out

    return texts.map(one)


def _json_of(root) -> str:
    """A document as JSON: attributes and children by name, repeated ones as arrays, text beside them as ``content``."""

    def shown(text: str) -> str:
        return json.dumps(text, ensure_ascii=False)

    out: list[str] = []
    waiting = ["}", root, f"{{{shown(local_name(root.tag))}:"]  # text to write and elements still to turn into text
    while waiting:
        e = waiting.pop()
        if isinstance(e, str):
            out.append(e)
            continue
        texts = [shown(s.strip()) for s in [e.text] + [c.tail for c in e] if s and s.strip()]
        fields: dict[str, list] = {local_name(k): [shown(v)] for k, v in e.attrib.items()}
        for child in e:
            fields.setdefault(local_name(child.tag), []).append(child)
        if not fields:
            out.append(texts[0] if texts else '""')
            continue
        if texts:
            fields.setdefault("content", []).extend(texts)
        parts: list = []
        for name, values in fields.items():
            parts.append(f"{',' if parts else '{'}{shown(name)}:{'[' if len(values) > 1 else ''}")
            for value in values:
                parts += [value, ","]
            parts[-1] = "]" if len(values) > 1 else ""
        waiting += reversed([*parts, "}"])
    return "".join(out)


@pandas_udf(_JSON_RESULT)
def xml_to_json_text(texts: pd.Series) -> pd.DataFrame:
    """JSON text of each XML document, root kept as the top key; parse errors in ``error``."""
    out_json, out_err = [], []
    for t in texts:
        if t is None:
            out_json.append(None)
            out_err.append(None)
            continue
        try:
            text = _json_of(ET.fromstring(t)) + "\n"
        except (ET.ParseError, ValueError) as exc:
            out_json.append(None)
            out_err.append(f"not well-formed XML: {exc}")
            continue
        out_json.append(text)
        out_err.append(None)
    return pd.DataFrame({"json": out_json, "error": out_err})


class _Number(str):
    """A JSON number kept exactly as written."""


def _xml_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _xml_of(key: str, value) -> str:
    if isinstance(value, list):
        return "".join(_xml_of(key, v) for v in value)
    if isinstance(value, dict):
        inner = "".join(_xml_of(k, value[k]) for k in sorted(value))
        return f"<{key}>{inner}</{key}>"
    if value is None:
        return f"<{key}></{key}>"
    if isinstance(value, bool):
        text = "true" if value else "false"
    elif isinstance(value, _Number):
        text = str(value)
    else:
        text = _xml_text(str(value))
    return f"<{key}>{text}</{key}>"


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON value")


XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="no"?>'


@pandas_udf(_XML_RESULT)
def json_to_xml_text(texts: pd.Series) -> pd.DataFrame:
    """XML document with a ``jsonData`` root for each JSON object; errors in ``error``."""
    out_xml, out_err = [], []
    for t in texts:
        if t is None:
            out_xml.append(None)
            out_err.append(None)
            continue
        try:
            value = json.loads(t, parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)
            inner = "".join(_xml_of(k, value[k]) for k in sorted(value)) if isinstance(value, dict) else ""
            inner.encode("utf-8")  # half of a surrogate pair has no UTF-8 form
        except ValueError as exc:
            out_xml.append(None)
            out_err.append(f"invalid JSON: {exc}")
            continue
        except RecursionError:
            out_xml.append(None)
            out_err.append("nested too deeply")
            continue
        if not isinstance(value, dict):
            out_xml.append(None)
            out_err.append(f"not a JSON object: {type(value).__name__}")
            continue
        out_xml.append(f"{XML_DECLARATION}<jsonData>{inner}</jsonData>\n")
        out_err.append(None)
    return pd.DataFrame({"xml": out_xml, "error": out_err})


def guarded_xpath_string(body: Column, ok: Column, path: str) -> Column:
    """Spark's ``xpath_string`` evaluated only on documents already checked well-formed."""
    return F.when(ok, F.xpath_string(body, F.lit(path)))
