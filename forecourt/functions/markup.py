"""Extract HTML elements into nested Spark arrays.

Matching nested tags requires a stack, which no built-in expression provides, so this step runs
in Python over Arrow batches. It only locates elements; ordinary column expressions interpret
the result downstream.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudo-attribute that returns the element's lowercase tag name.
TAG_NAME = "tag name"

_PAGES_PER_CHUNK = 256

# Spark config key for the Arrow batch size, and the limit used for batches of HTML pages.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_BATCH_BYTES = 2 << 20

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_REST_OF_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"""(<(?:/[^>]*+>?
            |(?i:script)(?=[\s/>]){_REST_OF_TAG}.*?(?:</(?i:script)(?=[\s/>])[^>]*+>|\Z)
            |(?i:style)(?=[\s/>]){_REST_OF_TAG}.*?(?:</(?i:style)(?=[\s/>])[^>]*+>|\Z)
            |[a-zA-Z]{_REST_OF_TAG}
            |!--.*?(?:-->|\Z)
            |[!?][^>]*+>?))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_REST_OF_TAG})(?<=>)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)


@dataclass(frozen=True)
class Select:
    """An element selector and the fields to extract from each match.

    Each match becomes a struct with the requested ``attributes``, its trimmed, non-empty text
    ``nodes`` if ``text`` is set, and one array per nested selector in ``inside``.
    """

    tag: str | None = None
    css_class: str | None = None
    attributes: tuple[str, ...] = ()
    text: bool = False
    inside: dict[str, "Select"] = field(default_factory=dict)

    def struct_type(self) -> pa.StructType:
        """Return the Arrow struct type of a single match."""
        fields = [(name, pa.string()) for name in self.attributes]
        fields += [("nodes", pa.list_(pa.string()))] if self.text else []
        fields += [
            (name, pa.list_(nested.struct_type()))
            for name, nested in self.inside.items()
        ]
        return pa.struct(fields)


def limit_arrow_batch_size(pages_df: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python at a few megabytes; a larger page is never split.

    A worker needs several times its batch size in memory. The limit is session-wide and is read
    when an action runs, so it is not restored afterwards. A user-configured limit is preserved.
    """
    conf = pages_df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, str(PAGE_BATCH_BYTES))
    return pages_df


def null_if_lacking_class(html: Column, css_class: str) -> Column:
    """Null out pages that cannot contain the CSS class, to avoid parsing them.

    A page is kept if a class attribute contains the name or an entity that might encode it. When
    passed directly to :func:`select_elements`, this runs in the same Python evaluation step and
    is cheaper than ``rlike``.
    """
    class_prefix = r"""(?i:class)[\s\v]*=[\s\v]*(?:"[^"]*|'[^']*|[^\s>]*)"""
    pattern = rf"{class_prefix}(?:&|\Q{css_class}\E[^\w-])"

    def prefilter_pages(pages: pa.Array) -> pa.Array:
        return pc.if_else(pc.match_substring_regex(pages, pattern), pages, None)

    return F.arrow_udf(prefilter_pages, "string")(html)


def select_elements(html: Column, **selectors: Select) -> Column:
    """Return a struct of each selector's matches in document order, treating null HTML as empty."""
    root_selector = Select(inside=selectors)
    return _apply_chunked_udf(
        html,
        root_selector.struct_type(),
        lambda pages: _select_from_pages(pages, root_selector),
    )


def select_in_json(body: Column, key: str, **selectors: Select) -> Column:
    """Like :func:`select_elements`, but for HTML stored in a string field of a JSON object.

    Returns a struct with the parsed ``page`` and a ``readable`` flag for the body. Spark's JSON
    parsers either ignore trailing text or reject duplicate keys and long strings, so the body is
    decoded in the UDF that already has to process it.
    """
    root_selector = Select(inside=selectors)
    fields = [
        pa.field("readable", pa.bool_()),
        pa.field("page", root_selector.struct_type()),
    ]

    def parse_bodies(bodies: list[str | None]) -> pa.Array:
        pages = [_get_json_string(body, key) for body in bodies]
        readable = pa.array([page is not None for page in pages], pa.bool_())
        return pa.StructArray.from_arrays(
            [readable, _select_from_pages(pages, root_selector)], fields=fields
        )

    return _apply_chunked_udf(body, pa.struct(fields), parse_bodies)


def text_at(matches: Column, index: int = 0, separator: str = "") -> Column:
    """Return the text of the match at ``index``, or null if the index is out of range."""
    return F.array_join(F.get(matches, index).nodes, separator)


def _apply_chunked_udf(
    texts: Column, result_type: pa.DataType, parse_chunk: Callable[[list], pa.Array]
) -> Column:
    def read_batch(batch: pa.Array) -> pa.Array:
        offsets = range(0, len(batch) or 1, _PAGES_PER_CHUNK)
        chunks = (
            batch.slice(offset, _PAGES_PER_CHUNK).to_pylist() for offset in offsets
        )
        return pa.concat_arrays([parse_chunk(chunk) for chunk in chunks])

    # Mark as nondeterministic so Catalyst cannot copy it into a pushed-down filter and parse twice.
    return F.arrow_udf(read_batch, from_arrow_type(result_type)).asNondeterministic()(
        texts
    )


def _select_from_pages(
    pages: list[str | None], root_selector: Select
) -> pa.StructArray:
    scanner = _TagScanner(pages)
    return scanner.read(scanner.page_starts, root_selector)


def _get_json_string(body: str | None, key: str) -> str | None:
    """Return the string at ``key``, or None.

    As in the JSON spec, numbers of any length are accepted, but NaN and Infinity are not.
    """
    try:
        # int() rejects NaN and Infinity, and float() accepts any number of digits.
        text = json.loads(body, parse_constant=int, parse_int=float)[key]
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    if not isinstance(text, str):
        return None
    # JSON escapes can produce lone surrogates, which cannot be stored as UTF-8.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


class _Tag(NamedTuple):
    """A parsed tag. ``step`` is its change in nesting depth; only start tags have attributes."""

    name: str
    step: int
    attributes: dict[str, str]
    classes: list[str]

    @classmethod
    def of(cls, markup: str) -> "_Tag":
        tag_match = _TAG.match(markup)
        if not tag_match:
            return cls("", 0, {}, [])
        name, rest = tag_match[2].lower(), tag_match[3]
        if tag_match[1]:
            return cls(name, -1, {}, [])
        attributes = {
            key.lower(): unescape(a or b or c)
            for key, a, b, c in _ATTRIBUTE.findall(rest)
        }
        attributes[TAG_NAME] = name
        is_self_closing = rest.endswith("/>") and _ATTRIBUTE.sub(" ", rest).endswith(
            "/>"
        )
        is_complete = (
            is_self_closing or name in _VOID_TAGS or name in ("script", "style")
        )
        return cls(
            name,
            0 if is_complete else 1,
            attributes,
            attributes.get("class", "").split(),
        )


class _TagScanner:
    """Tokenises pages into one sequence of (tag, text) pairs. An empty tag starts each page."""

    def __init__(self, pages: list[str | None]):
        tokens, starts = [], []
        for page in pages:
            starts.append(len(tokens) // 2)
            tokens.append("")
            tokens += _MARKUP.split(page or "")
        markup = pa.array(tokens[::2], pa.string()).dictionary_encode()
        self.page_starts = np.array(starts, int)
        self.tags = [_Tag.of(text) for text in markup.dictionary.to_pylist()]
        self.tag_at = markup.indices.to_numpy()
        self.ends = self._element_ends(np.array([*starts, len(markup)]))

        texts = pa.array(tokens[1::2], pa.string())
        has_entity = pc.match_substring(texts, "&")
        decoded = pa.array(
            map(unescape, texts.filter(has_entity).to_pylist()), pa.string()
        )
        texts = pc.utf8_trim(
            pc.replace_with_mask(texts, has_entity, decoded), WHITE_SPACE
        )
        is_node = pc.binary_length(texts).to_numpy() > 0
        self.nodes = texts.filter(is_node)
        self.nodes_before = np.append(0, is_node.cumsum())

    def read(self, starts: np.ndarray, selector: Select) -> pa.StructArray:
        """Extract the selector's fields from the elements at the given start positions."""
        ends = self.ends[starts]
        columns = [
            self._attribute(name).take(self.tag_at[starts])
            for name in selector.attributes
        ]
        if selector.text:
            first = self.nodes_before[starts]
            last = self.nodes_before[ends]
            columns.append(_slice_to_lists(self.nodes, first, last))
        for nested in selector.inside.values():
            matches = self._find(nested)
            first = matches.searchsorted(starts + 1)
            last = matches.searchsorted(ends)
            columns.append(_slice_to_lists(self.read(matches, nested), first, last))
        return pa.StructArray.from_arrays(columns, fields=list(selector.struct_type()))

    def _attribute(self, name: str) -> pa.Array:
        return pa.array([tag.attributes.get(name) for tag in self.tags], pa.string())

    def _find(self, selector: Select) -> np.ndarray:
        is_match = [
            (
                selector.css_class in tag.classes
                if selector.css_class
                else TAG_NAME in tag.attributes
            )
            and selector.tag in (None, tag.attributes[TAG_NAME])
            for tag in self.tags
        ]
        return np.flatnonzero(np.array(is_match, bool)[self.tag_at])

    def _element_ends(self, page_bounds: np.ndarray) -> np.ndarray:
        """Find each element's end position. Sorting by depth makes well-nested pairs adjacent."""
        names = pa.array(
            [tag.name for tag in self.tags], pa.string()
        ).dictionary_encode()
        name_ids = names.indices.to_numpy()[self.tag_at]
        depth_deltas = np.array([tag.step for tag in self.tags], int)[self.tag_at]
        page_ids = np.repeat(np.arange(len(self.page_starts)), np.diff(page_bounds))
        candidates = np.flatnonzero(depth_deltas)
        depths = depth_deltas.cumsum() + (depth_deltas < 0)
        candidates = candidates[np.argsort(depths[candidates], kind="stable")]
        left, right = candidates[:-1], candidates[1:]
        is_pair = (
            (depth_deltas[left] > depth_deltas[right])
            & (name_ids[left] == name_ids[right])
            & (page_ids[left] == page_ids[right])
            & (depths[left] == depths[right])
        )

        ends = np.arange(len(depth_deltas))
        ends[left[is_pair]], ends[self.page_starts] = right[is_pair], page_bounds[1:]
        unmatched = np.setdiff1d(
            candidates, np.append(left[is_pair], right[is_pair]), assume_unique=True
        )
        for malformed_page in np.unique(page_ids[unmatched]):
            _match_end_tags(
                range(*page_bounds[malformed_page : malformed_page + 2]),
                name_ids,
                depth_deltas,
                ends,
            )
        return ends


def _match_end_tags(
    page: range, name_ids: np.ndarray, depth_deltas: np.ndarray, ends: np.ndarray
) -> None:
    """Match each end tag to the nearest open element of the same name, updating ``ends`` in place.

    Elements still open inside it are closed too. Unmatched end tags are ignored.
    """
    stack, open_count = [], Counter()
    for position, name_id, delta in zip(
        page, name_ids[page].tolist(), depth_deltas[page].tolist()
    ):
        if delta > 0:
            ends[position] = page.stop
            stack.append((position, name_id))
            open_count[name_id] += 1
        elif delta < 0 and open_count[name_id]:
            closed_id = None
            while closed_id != name_id:
                start, closed_id = stack.pop()
                ends[start] = position
                open_count[closed_id] -= 1


def _slice_to_lists(
    values: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    """Slice ``values`` into one list per (start, stop) range; ranges may overlap."""
    sizes = np.maximum(stops - starts, 0)
    offsets = np.append(0, sizes.cumsum())
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.ListArray.from_arrays(offsets, values.take(positions))
