"""A small sandboxed template language for conversations, compiled to Python
closures.

    {{ message.text | escape }}                 an expression with filters
    {% for message in messages %} ... {% endfor %}
    {% if message.role == 'user' %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    text the model learns to write

Expressions know string and number literals, names, fields after a dot, ``+``,
``==``, ``!=``, ``not``, ``and`` and ``or``. A template reaches nothing but the
values it is given: fields are looked up in mappings only, never as Python
attributes. Parsing gives a syntax tree; parts without names are computed once
(constant folding), and what is left becomes one closure per node.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

#: A rendered piece: its text, and whether it is under the generation mark.
Piece = tuple[str, bool]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(==|!=|[|.+()])|([A-Za-z_]\w*))""", re.S)
CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")


class TemplateError(ValueError):
    """The template is not well formed."""


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string (``##``,
    ``</turn>``) and before every backslash, so that it holds none."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """What ``escape`` or ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: m[1], text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "escape_line": lambda text: escape(text).replace("\n", "\\\n"),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
}


class _Expression:
    """Recursive descent over one expression; nodes are tuples (kind, ...)."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((("text", "number", "sign", "name")[found.lastindex - 1], found[found.lastindex]))
            at = found.end()

    def next_is(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def whole(self) -> tuple:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"{self.tokens[0][1]!r} is not expected")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.next_is("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.next_is("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        node = self.joined()
        while sign := self.next_is("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.next_is("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.next_is("|"):
            name = self.name()
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            node = ("filter", node, ("constant", name))
        return node

    def value(self) -> tuple:
        if self.next_is("("):
            node = self.either()
            if not self.next_is(")"):
                raise TemplateError("a bracket is not closed")
            return node
        if not self.tokens:
            raise TemplateError("a value is missing")
        kind, value = self.tokens.pop(0)
        if kind == "text":
            return ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), value[1:-1], flags=re.S))
        if kind == "number":
            return ("constant", int(value))
        if kind == "sign":
            raise TemplateError(f"{value!r} is not expected")
        node = ("name", value)
        while self.next_is("."):
            node = ("field", node, ("constant", self.name()))
        return node


def _text(value) -> str:
    return "" if value is None else str(value)


OPERATIONS: dict[str, Callable] = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b),
    "field": lambda a, b: a.get(b) if isinstance(a, Mapping) else None,
    "filter": lambda a, b: FILTERS[b](_text(a)),
}


def _folded(node: tuple) -> tuple:
    """The expression with every part that has no names computed."""
    if node[0] in ("constant", "name"):
        return node
    parts = tuple(map(_folded, node[1:]))
    if all(p[0] == "constant" for p in parts):
        return ("constant", OPERATIONS[node[0]](*(p[1] for p in parts)))
    return (node[0], *parts)


def _closure(node: tuple) -> Callable[[dict], object]:
    if node[0] == "constant":
        return lambda names: node[1]
    if node[0] == "name":
        return lambda names: names.get(node[1])
    operation, parts = OPERATIONS[node[0]], [_closure(p) for p in node[1:]]
    if len(parts) == 1:
        return lambda names: operation(parts[0](names))
    first, second = parts
    return lambda names: operation(first(names), second(names))


def parse(source: str) -> list[tuple]:
    """Syntax tree of a template, constants folded."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        pieces += [("text", source[at : tag.start()]), ("print", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces = [*pieces, ("text", source[at:])][::-1]

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        body: list[tuple] = []
        while pieces:
            kind, value = pieces.pop()
            if kind == "print" or kind == "text":
                node = ("constant", value) if kind == "text" else _folded(_Expression(value).whole())
                if node[0] == "constant" and body and body[-1][0] == "write" and body[-1][1][0] == "constant":
                    node = ("constant", body.pop()[1][1] + _text(node[1]))
                if node != ("constant", ""):
                    body.append(("write", ("constant", _text(node[1])) if node[0] == "constant" else node))
                continue
            word, _, rest = value.partition(" ")
            if word in ends:
                return body, word
            if word == "for":
                loop = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
                if not loop:
                    raise TemplateError(f"cannot read {value!r}")
                body.append(("for", loop[1], _folded(_Expression(loop[2]).whole()), block(("endfor",))[0]))
            elif word == "if":
                test = _folded(_Expression(rest).whole())
                yes, end = block(("else", "endif"))
                no = block(("endif",))[0] if end == "else" else []
                body += (yes if test[1] else no) if test[0] == "constant" else [("if", test, yes, no)]
            elif word == "generation":
                body.append(("generation", block(("endgeneration",))[0]))
            else:
                raise TemplateError(f"{value!r} is not expected")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return body, ""

    return block(())[0]


def _body(nodes: list[tuple], marked: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_step(node, marked) for node in nodes]

    def run(names: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def _step(node: tuple, marked: bool) -> Callable[[dict], Iterable[Piece]]:
    if node[0] == "write":
        value = _closure(node[1])
        return lambda names: ((_text(value(names)), marked),)
    if node[0] == "generation":
        return _body(node[1], True)
    if node[0] == "if":
        test, yes, no = _closure(node[1]), _body(node[2], marked), _body(node[3], marked)
        return lambda names: yes(names) if test(names) else no(names)
    name, values, inner = node[1], _closure(node[2]), _body(node[3], marked)

    def loop(names: dict) -> Iterator[Piece]:
        for value in values(names) or ():
            yield from inner({**names, name: value})

    return loop


def compile_template(source: str) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to rendered pieces. Pieces come one by one, so a
    loop over a stream of messages never holds them all."""
    return _body(parse(source), False)
