"""A compiler for chat templates, written in a small, sandboxed subset of the Jinja syntax used in model cards.

==============  =====================================================================================================
Output          ``{{ expression }}``; ``{# comments #}``; a ``-`` inside a delimiter strips the adjacent whitespace
Statements      ``for name in ...``, ``if`` / ``elif`` / ``else``, ``set name = ...``, and ``generation``, which marks
                the text that the model is trained to produce. All but ``set`` close with ``end...``.
Expressions     strings, integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``, ``+ - % ~``,
                comparisons, ``in``, ``not``, ``and``, ``or``, ``a if b else c``
Filters         ``trim``, ``lower``, ``upper``, ``capitalize``, ``length``
Inside a loop   ``loop.index``, ``loop.index0``, ``loop.first``, ``loop.last``, ``loop.length``
==============  =====================================================================================================

A template is parsed into a syntax tree, constant folding is applied, and each remaining node is compiled to a Python
closure. Templates cannot call functions or access Python attributes: dot notation only performs a key lookup.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is invalid."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant, or the name of a variable or an operation."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass(frozen=True)
class ListChunk:
    """A chunk of a list that is too long to render at once. Concatenating the rendered chunks gives the full output.

    A template sees the list's full ``size``, may loop over it once, and can look up the ``known`` elements. Only the
    indices in ``shown`` are rendered. The first chunk emits the text before the loop, and the last the text after it.
    """

    size: int
    shown: range
    known: Mapping[int, Any]

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, index: int) -> Any:
        if (index := range(self.size)[index]) not in self.known:
            raise TemplateError(
                f"Element {index} is out of reach while {self.shown} is rendered"
            )
        return self.known[index]


@dataclass
class RenderState:
    """The output buffer and the code point spans produced by ``generation`` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    muted: bool = False
    past_excerpt: bool = False


def compile_template(
    source: str, constants: Mapping[str, Any]
) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function that takes variables by keyword and returns the text and generation spans."""
    render_root = _compile_node(fold_constants(parse(source), constants))

    def render(**variables: Any) -> tuple[str, list[tuple[int, int]]]:
        state = RenderState(
            muted=any(
                isinstance(v, ListChunk) and v.shown.start > 0
                for v in variables.values()
            )
        )
        render_root({**variables, **constants}, state)
        return "".join(state.parts), state.spans

    return render


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    try:
        return container[key]
    except (LookupError, TypeError):
        return None


_FILTERS = {
    "trim": lambda value: _text(value).strip(),
    "lower": lambda value: _text(value).lower(),
    "upper": lambda value: _text(value).upper(),
    "capitalize": lambda value: _text(value).capitalize(),
    "length": lambda value: len(value or ()),
}
_OPERATIONS = _FILTERS | {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in (container or ()),
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _text(left) + _text(right),
    "item": _get_item,
    "list": lambda *values: values,
}
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
# Ordered from lowest to highest precedence.
_PRECEDENCE = [
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_TAG_PATTERN = re.compile(
    rf"""(\{{#.*?#\}}|\{{\{{(?:{_STRING_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%\}})""",
    re.DOTALL,
)


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    parts, items = _TAG_PATTERN.split(source), deque()
    for prev_tag, text, tag in zip(["", *parts[1::2]], parts[::2], [*parts[1::2], ""]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        items.append(
            Node(
                "output",
                children=(
                    Node("constant", text.rstrip() if tag[2:3] == "-" else text),
                ),
            )
        )
        tokens = _TokenStream(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            items.append(Node("output", children=(tokens.last_expression(),)))
        elif tag.startswith("{%"):
            items.append(tokens)
    return _parse_block(items)


class _TokenStream:
    """A token stream and recursive descent parser for the contents of one tag."""

    def __init__(self, source: str):
        self._source = source
        self._rest = deque(_TOKEN_PATTERN.findall(source))

    def peek(self) -> str:
        return self._rest[0] if self._rest else ""

    def take(self, *expected: str) -> str | None:
        return self._rest.popleft() if self.peek() in expected else None

    def expect(self, *expected: str) -> str:
        return self.take(*expected) or self._fail(" or ".join(expected))

    def name(self) -> str:
        return (
            self._rest.popleft()
            if re.fullmatch(r"[A-Za-z]\w*", self.peek())
            else self._fail("a name")
        )

    def finish(self) -> None:
        if self._rest:
            self._fail("the end of the tag")

    def last_expression(self) -> Node:
        node = self._expression()
        self.finish()
        return node

    def _fail(self, expected: str):
        raise TemplateError(
            f"Expected {expected} but found {self.peek()!r} in {self._source!r}"
        )

    def _expression(self) -> Node:
        node = self._operation(0)
        if not self.take("if"):
            return node
        test = self._operation(0)
        return Node(
            "if",
            children=(
                test,
                node,
                self._expression() if self.take("else") else Node("constant"),
            ),
        )

    def _operation(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._chain()
        if _PRECEDENCE[level] == ("not",):
            return (
                Node("apply", "not", (self._operation(level),))
                if self.take("not")
                else self._operation(level + 1)
            )
        node = self._operation(level + 1)
        while op := self.take(*_PRECEDENCE[level]):
            node = Node(
                op if op in ("and", "or") else "apply",
                op,
                (node, self._operation(level + 1)),
            )
        return node

    def _chain(self) -> Node:
        node = self._atom()
        while op := self.take(".", "[", "|"):
            if op == "|":
                node = Node("apply", self.expect(*_FILTERS), (node,))
            elif op == ".":
                node = Node("apply", "item", (node, Node("constant", self.name())))
            else:
                node = Node("apply", "item", (node, self._expression()))
                self.expect("]")
        return node

    def _atom(self) -> Node:
        if self.take("("):
            node = self._expression()
            self.expect(")")
            return node
        if self.take("["):
            values = [self._expression()]
            while self.expect(",", "]") == ",":
                values.append(self._expression())
            return Node("apply", "list", tuple(values))
        if self.take("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        if self.peek().isdecimal():
            return Node("constant", int(self._rest.popleft()))
        if re.fullmatch(_STRING_PATTERN, self.peek(), re.DOTALL):
            text = self._rest.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                    text,
                ),
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name])
            if name in _LITERALS
            else Node("variable", name)
        )


def _parse_block(items: deque, *end_keywords: str) -> Node:
    """Parse statements up to a tag that starts with one of ``end_keywords``, without consuming that tag."""
    body = []
    while items and not (
        isinstance(items[0], _TokenStream) and items[0].peek() in end_keywords
    ):
        item = items.popleft()
        body.append(
            _parse_statement(item, items) if isinstance(item, _TokenStream) else item
        )
    if end_keywords and not items:
        raise TemplateError(f"The template ends before {end_keywords[-1]}")
    return Node("block", children=tuple(body))


def _parse_closed_block(items: deque, end_keyword: str) -> Node:
    body = _parse_block(items, end_keyword)
    tag = items.popleft()
    tag.expect(end_keyword)
    tag.finish()
    return body


def _parse_statement(tag: _TokenStream, items: deque) -> Node:
    keyword = tag.expect("for", "if", "set", "generation")
    if keyword == "if":
        return _parse_conditional(tag, items)
    if keyword == "generation":
        tag.finish()
        return Node(
            "generation", children=(_parse_closed_block(items, "endgeneration"),)
        )
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    value = tag.last_expression()
    return Node(
        keyword,
        name,
        (value, _parse_closed_block(items, "endfor")) if keyword == "for" else (value,),
    )


def _parse_conditional(tag: _TokenStream, items: deque) -> Node:
    test = tag.last_expression()
    body = _parse_block(items, "elif", "else", "endif")
    end_tag = items.popleft()
    keyword = end_tag.expect("elif", "else", "endif")
    if keyword == "elif":
        return Node("if", children=(test, body, _parse_conditional(end_tag, items)))
    end_tag.finish()
    return Node(
        "if",
        children=(
            test,
            body,
            _parse_closed_block(items, "endif") if keyword == "else" else Node("block"),
        ),
    )


def fold_constants(tree: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate expressions that depend only on ``constants``, drop dead branches, and merge adjacent text nodes."""
    shadowed_names = _bound_names(tree)
    return _fold_node(
        tree,
        {
            name: value
            for name, value in constants.items()
            if name not in shadowed_names
        },
    )


def _bound_names(node: Node) -> set[str]:
    return set().union(
        [node.value] if node.kind in ("for", "set") else [],
        *map(_bound_names, node.children),
    )


def _fold_node(node: Node, constants: Mapping[str, Any]) -> Node:
    node = node._replace(
        children=tuple(_fold_node(child, constants) for child in node.children)
    )
    match node:
        case ("variable", name, _) if name in constants:
            return Node("constant", constants[name])
        case ("apply", name, operands) if all(
            operand.kind == "constant" for operand in operands
        ):
            # Leave a failing operation unfolded, since its branch may never be executed.
            with suppress(TypeError, ZeroDivisionError):
                return Node(
                    "constant",
                    _OPERATIONS[name](*(operand.value for operand in operands)),
                )
        case ("if", _, [("constant", test, _), then_branch, else_branch]):
            return then_branch if test else else_branch
        case ("and" | "or", op, [("constant", value, _) as left, right]):
            return right if bool(value) == (op == "and") else left
        case ("block", _, children):
            flattened = [
                stmt
                for child in children
                for stmt in (child.children if child.kind == "block" else [child])
            ]
            return Node("block", children=_merge_text_nodes(flattened))
    return node


def _merge_text_nodes(statements: list[Node]) -> tuple[Node, ...]:
    merged = []
    for node in statements:
        if node.kind == "output" and node.children[0].kind == "constant":
            node = Node("text", _text(node.children[0].value))
        if node.kind == "text" and merged and merged[-1].kind == "text":
            node = Node("text", merged.pop().value + node.value)
        merged.append(node)
    return tuple(node for node in merged if node != Node("text", ""))


def _compile_node(node: Node) -> Callable[[dict, RenderState], Any]:
    """Compile a node to a function of the scope and render state. Expressions return values; statements write output."""
    value = node.value
    match node.kind, [_compile_node(child) for child in node.children]:
        case "constant", _:
            return lambda scope, state: value
        case "variable", _:
            return lambda scope, state: scope.get(value)
        case "apply", operands:
            operation = _OPERATIONS[value]
            return lambda scope, state: operation(
                *[operand(scope, state) for operand in operands]
            )
        case "and", [left, right]:
            return lambda scope, state: left(scope, state) and right(scope, state)
        case "or", [left, right]:
            return lambda scope, state: left(scope, state) or right(scope, state)
        case "if", [test, then_branch, else_branch]:
            return lambda scope, state: (
                then_branch if test(scope, state) else else_branch
            )(scope, state)
        case "text", _:
            return lambda scope, state: _write(state, value)
        case "output", [expr]:
            return lambda scope, state: _write(state, _text(expr(scope, state)))
        case "set", [expr]:
            return lambda scope, state: scope.update({value: expr(scope, state)})
        case "for", [elements, body]:
            return lambda scope, state: _render_loop(
                value, elements(scope, state) or (), body, scope, state
            )
        case "generation", [body]:
            return lambda scope, state: _render_generation(body, scope, state)
        case _, statements:
            return lambda scope, state: _render_statements(statements, scope, state)


def _write(state: RenderState, text: str) -> None:
    if not state.muted:
        state.parts.append(text)
        state.length += len(text)


def _render_statements(
    statements: list[Callable], scope: dict, state: RenderState
) -> None:
    for statement in statements:
        statement(scope, state)


def _render_loop(
    name: str, elements: Any, body: Callable, scope: dict, state: RenderState
) -> None:
    size = len(elements)
    is_chunk = isinstance(elements, ListChunk)
    if is_chunk:
        if state.past_excerpt:
            raise TemplateError(
                "A list that is rendered in stretches can be looped over only once"
            )
        state.muted, state.past_excerpt = False, True
    for index in elements.shown if is_chunk else range(size):
        loop = {
            "index": index + 1,
            "index0": index,
            "first": index == 0,
            "last": index == size - 1,
            "length": size,
        }
        body({**scope, name: elements[index], "loop": loop}, state)
    if is_chunk:
        state.muted = elements.shown.stop < size


def _render_generation(body: Callable, scope: dict, state: RenderState) -> None:
    start = state.length
    body(scope, state)
    if state.length > start or not state.muted:
        state.spans.append((start, state.length))
