"""A small, sandboxed template language for chat transcripts.

    {{ expression }}                      writes a value
    {% for name in messages %} {% endfor %}
    {% if expression %} {% elif expression %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}  marks text that a model should learn to write

Expressions know strings, names, ``name.field``, ``==``, ``!=``, ``+``,
``and``, ``or``, ``not``, parentheses and filters (``value | escape``). There
are no calls and no access to Python objects. A template is parsed into a
tree, constant parts of the tree are folded, and each remaining node becomes
a Python closure; rendering runs only these closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))""")
_UNARY, _LEVELS = "not", (("or",), ("and",), ("==", "!="), ("+",))


class TemplateError(ValueError):
    """The template is malformed or uses a name that it has no value for."""


@dataclass
class Node:
    """``kind`` with its operands; ``text``, ``name`` and ``==`` are kinds, for example."""

    kind: str
    value: str = ""
    children: list[Node] = field(default_factory=list)


@dataclass
class Rendered:
    """Text in pieces, and the spans of it (code points) that are to be learned."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[dict[str, Any], Rendered], Any]


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def next_is(self, *values: str) -> bool:
        return self.at < len(self.tokens) and self.tokens[self.at][0] != "string" and self.tokens[self.at][1] in values

    def take(self, kind: str = "") -> str:
        if self.at == len(self.tokens) or kind and self.tokens[self.at][0] != kind:
            raise TemplateError(f"{kind or 'a value'} is missing in an expression")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def parse(self) -> Node:
        node = self.binary(0)
        if self.at != len(self.tokens):
            raise TemplateError(f"{self.tokens[self.at][1]!r} is out of place")
        return node

    def binary(self, level: int) -> Node:
        if level == len(_LEVELS):
            return self.unary()
        node = self.binary(level + 1)
        while self.next_is(*_LEVELS[level]):
            node = Node(self.take(), children=[node, self.binary(level + 1)])
        return node

    def unary(self) -> Node:
        if self.next_is(_UNARY):
            self.take()
            return Node(_UNARY, children=[self.unary()])
        if self.next_is("("):
            self.take()
            node = self.binary(0)
            if not self.next_is(")"):
                raise TemplateError("a bracket isn't closed")
            self.take()
        elif self.at < len(self.tokens) and self.tokens[self.at][0] == "string":
            node = Node("text", self.take()[1:-1])
        else:
            node = Node("name", self.take("name"))
        while self.next_is(".", "|"):
            kind = "field" if self.take() == "." else "filter"
            node = Node(kind, self.take("name"), [node])
        return node


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts = [part for part in _PARTS.split(source) if part]
    tree, rest = _block(parts, 0, ())
    if rest != len(parts):
        raise TemplateError(f"{parts[rest]} is out of place")
    return tree


def _block(parts: list[str], at: int, until: tuple[str, ...]) -> tuple[Node, int]:
    block = Node("block")
    while at < len(parts):
        part = parts[at]
        if part.startswith("{{"):
            block.children.append(Node("write", children=[_Expression(part[2:-2]).parse()]))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in until:
                return block, at
            node, at = _statement(word, rest, parts, at)
            block.children.append(node)
        else:
            block.children.append(Node("write", children=[Node("text", part)]))
        at += 1
    if until:
        raise TemplateError(f"{until[-1]} is missing")
    return block, at


def _statement(word: str, rest: str, parts: list[str], at: int) -> tuple[Node, int]:
    if word == "generation":
        body, at = _block(parts, at + 1, ("endgeneration",))
        return Node("generation", children=[body]), at
    if word == "for":
        loop = re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip())
        if not loop:
            raise TemplateError("a loop reads: for name in list")
        body, at = _block(parts, at + 1, ("endfor",))
        return Node("for", loop[1], [_Expression(loop[2]).parse(), body]), at
    if word == "if":
        test = _Expression(rest).parse()
        body, at = _block(parts, at + 1, ("elif", "else", "endif"))
        ending, _, rest = parts[at][2:-2].strip().partition(" ")
        other = Node("block")
        if ending == "elif":
            other, at = _statement("if", rest, parts, at)
        elif ending == "else":
            other, at = _block(parts, at + 1, ("endif",))
        return Node("if", children=[test, body, other]), at
    raise TemplateError(f"unknown statement {word!r}")


def fold(node: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    """The same tree with everything computed that needs no conversation."""
    children = [fold(child, filters) for child in node.children]
    constant = children and all(child.kind == "text" for child in children)
    if node.kind == "block":
        merged: list[Node] = []
        for child in (inner for c in children for inner in (c.children if c.kind == "block" else [c])):
            if merged and all(n.kind == "write" and n.children[0].kind == "text" for n in (merged[-1], child)):
                merged[-1] = Node("write", children=[Node("text", merged[-1].children[0].value + child.children[0].value)])
            else:
                merged.append(child)
        return Node("block", children=merged)
    if node.kind == "if" and children[0].kind == "text":
        return children[1] if children[0].value else children[2]
    if constant and node.kind == "+":
        return Node("text", children[0].value + children[1].value)
    if constant and node.kind in ("==", "!="):
        return Node("text", "true" if (children[0].value == children[1].value) == (node.kind == "==") else "")
    if constant and node.kind == "filter" and node.value in filters:
        return Node("text", filters[node.value](children[0].value))
    return Node(node.kind, node.value, children)


def generate(node: Node, filters: dict[str, Callable[[str], str]]) -> Closure:
    """A closure for the node: expressions return a value, statements write."""
    kind, value = node.kind, node.value
    parts = [generate(child, filters) for child in node.children]
    if kind == "text":
        return lambda names, out: value
    if kind == "name":
        return lambda names, out: _named(names, value)
    if kind == "field":
        return lambda names, out: _named(parts[0](names, out), value)
    if kind == "filter":
        if value not in filters:
            raise TemplateError(f"unknown filter {value!r}")
        return lambda names, out: filters[value](parts[0](names, out))
    if kind == "==":
        return lambda names, out: parts[0](names, out) == parts[1](names, out)
    if kind == "!=":
        return lambda names, out: parts[0](names, out) != parts[1](names, out)
    if kind == "+":
        return lambda names, out: parts[0](names, out) + parts[1](names, out)
    if kind == "and":
        return lambda names, out: parts[0](names, out) and parts[1](names, out)
    if kind == "or":
        return lambda names, out: parts[0](names, out) or parts[1](names, out)
    if kind == "not":
        return lambda names, out: not parts[0](names, out)
    if kind == "write":
        return lambda names, out: out.write(parts[0](names, out))
    if kind == "if":
        return lambda names, out: parts[1 if parts[0](names, out) else 2](names, out)

    def block(names: dict[str, Any], out: Rendered) -> None:
        for part in parts:
            part(names, out)

    def loop(names: dict[str, Any], out: Rendered) -> None:
        for item in parts[0](names, out):
            parts[1](names | {value: item}, out)

    def generation(names: dict[str, Any], out: Rendered) -> None:
        start = out.length
        parts[0](names, out)
        if out.length > start:
            out.spans.append((start, out.length))

    return {"block": block, "for": loop, "generation": generation}[kind]


def _named(values: Any, name: str) -> Any:
    if not isinstance(values, dict) or name not in values:
        raise TemplateError(f"{name!r} has no value")
    return values[name]


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[list[dict[str, str]]], Rendered]:
    """A function that renders a list of messages."""
    run = generate(fold(parse(source), filters), filters)

    def render(messages: list[dict[str, str]]) -> Rendered:
        out = Rendered()
        run({"messages": messages}, out)
        return out

    return render
