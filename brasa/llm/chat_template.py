"""A small sandboxed template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for x in xs %}``, ``{% if %}``, ``{% elif %}`` and
``{% else %}`` control the flow, and ``{% generation %}`` marks what a model should learn
to write. Expressions know names, fields of mappings (``message.role``), ``loop.first``,
``loop.last`` and ``loop.index``, text and whole numbers, ``~`` (join as text), ``==``,
``!=``, ``not``, ``and``, ``or``, brackets and ``| filter``. A template reaches only the
values it is given and the filters below: there are no calls and no Python attributes.
"""

from __future__ import annotations

import ast
import functools
import re
from collections.abc import Callable, Mapping

Spans = list[tuple[int, int]]


class TemplateError(ValueError):
    """The template does not follow the language."""


def escape_text(text: str) -> str:
    """Text without control strings: a backslash is put after the first sign of each
    ``<|`` (and one more where backslashes stand there already)."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_text(text: str) -> str:
    """The text from which ``escape_text`` made ``text``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """As ``escape_text``, and on one line."""
    return escape_text(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text from which ``escape_line`` made ``text``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape_text, "escape_line": escape_line, "trim": str.strip, "upper": str.upper,
    "lower": str.lower}

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_WORDS = re.compile(r"""\s*('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\d+|\w+|==|!=|[.|~()])""", re.S)


def _text(value: object) -> str:
    return "" if value is None else str(value)


# Expressions are tuples: ("value", v), ("name", n), ("field", e, n), ("filter", e, n),
# ("not", e) and (operator, left, right).
_BINARY = [["or"], ["and"], ["==", "!="], ["~"]]
_COMPUTE: dict[str, Callable] = {
    "~": lambda a, b: _text(a) + _text(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b}


class _Expression:
    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            m = _WORDS.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append(m[1])
            at = m.end()
        self.tree = self.binary(0)
        if self.words:
            raise TemplateError(f"unexpected {self.words[0]!r} in {source!r}")

    def take(self, *wanted: str) -> str | None:
        return self.words.pop(0) if self.words and self.words[0] in wanted else None

    def binary(self, level: int) -> tuple:
        if level == len(_BINARY):
            return self.unary()
        left = self.binary(level + 1)
        while operator := self.take(*_BINARY[level]):
            left = folded((operator, left, self.binary(level + 1)))
        return left

    def unary(self) -> tuple:
        if self.take("not"):
            return folded(("not", self.unary()))
        if not self.words:
            raise TemplateError("an expression ends too early")
        word = self.words.pop(0)
        if word == "(":
            tree = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
        elif word[0] in "'\"" or word.isdigit():
            tree = ("value", ast.literal_eval(word))
        elif word.isidentifier():
            tree = ("name", word)
        else:
            raise TemplateError(f"unexpected {word!r}")
        while sign := self.take(".", "|"):
            name = self.words.pop(0) if self.words else ""
            if sign == "|" and name not in FILTERS or not name.isidentifier():
                raise TemplateError(f"no such {'filter' if sign == '|' else 'field'}: {name!r}")
            tree = folded(("filter" if sign == "|" else "field", tree, name))
        return tree


def folded(tree: tuple) -> tuple:
    """``tree`` computed now if all that it needs is constant."""
    kind, *parts = tree
    if kind in ("filter", "not") and parts[0][0] == "value":
        value = parts[0][1]
        return ("value", not value if kind == "not" else FILTERS[parts[1]](_text(value)))
    if kind in _COMPUTE and all(p[0] == "value" for p in parts):
        return ("value", _COMPUTE[kind](parts[0][1], parts[1][1]))
    return tree


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "value":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    inner = _evaluator(parts[0])
    if kind == "field":
        def field(scope: dict) -> object:
            owner = inner(scope)
            return owner.get(parts[1]) if isinstance(owner, Mapping) else None
        return field
    if kind == "filter":
        change = FILTERS[parts[1]]
        return lambda scope: change(_text(inner(scope)))
    if kind == "not":
        return lambda scope: not inner(scope)
    other = _evaluator(parts[1])
    if kind == "and":
        return lambda scope: inner(scope) and other(scope)
    if kind == "or":
        return lambda scope: inner(scope) or other(scope)
    compute = _COMPUTE[kind]
    return lambda scope: compute(inner(scope), other(scope))


class _Output:
    """The text written so far and the spans of it that a model generates."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: Spans = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Writer = Callable[[dict, _Output], None]


class _Blocks:
    """Reads text and tags into nodes: ("text", s), ("write", e), ("for", name, e, body),
    ("if", [(e, body), ...]) and ("generation", body)."""

    def __init__(self, template: str):
        self.parts = [p for p in _TAGS.split(template) if p]
        self.nodes, end = self.body()
        if end:
            raise TemplateError(f"unexpected {end!r}")

    def body(self, *ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while self.parts:
            part = self.parts.pop(0)
            if part.startswith("{{"):
                tree = _Expression(part[2:-2]).tree
                nodes.append(("text", _text(tree[1])) if tree[0] == "value" else ("write", tree))
            elif part.startswith("{%"):
                words = part[2:-2].strip()
                head, _, rest = words.partition(" ")
                if head in ends:
                    return joined(nodes), words
                nodes += self.block(head, rest)
            else:
                nodes.append(("text", part))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return joined(nodes), ""

    def block(self, head: str, rest: str) -> list[tuple]:
        if head == "generation":
            return [("generation", self.body("endgeneration")[0])]
        if head == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
            return [("for", m[1], _Expression(m[2]).tree, self.body("endfor")[0])]
        if head != "if":
            raise TemplateError(f"unknown tag {head!r}")
        branches, tag = [], f"if {rest}"
        while tag != "endif":
            test = ("value", True) if tag == "else" else _Expression(tag.partition(" ")[2]).tree
            body, tag = self.body(*(["endif"] if tag == "else" else ["elif", "else", "endif"]))
            if test[0] != "value":
                branches.append((test, body))
            elif test[1]:  # always taken: what follows is never reached
                branches.append((test, body))
                while tag != "endif":
                    tag = self.body("elif", "else", "endif")[1]
        if branches and branches[0][0][0] == "value":
            return branches[0][1]
        return [("if", branches)]


def joined(nodes: list[tuple]) -> list[tuple]:
    """Neighbouring constant texts as one."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node[1])
        else:
            out.append(node)
    return out


def _writer(nodes: list[tuple]) -> Writer:
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def _step(node: tuple) -> Writer:
    kind = node[0]
    if kind == "text":
        return lambda scope, out: out.write(node[1])
    if kind == "write":
        value = _evaluator(node[1])
        return lambda scope, out: out.write(_text(value(scope)))
    if kind == "generation":
        inside = _writer(node[1])

        def generation(scope: dict, out: _Output) -> None:
            start = out.length
            inside(scope, out)
            out.spans.append((start, out.length))
        return generation
    if kind == "if":
        branches = [(_evaluator(test), _writer(body)) for test, body in node[1]]

        def choose(scope: dict, out: _Output) -> None:
            for test, body in branches:
                if test(scope):
                    return body(scope, out)
        return choose
    name, values, body = node[1], _evaluator(node[2]), _writer(node[3])

    def loop(scope: dict, out: _Output) -> None:
        items = list(values(scope) or [])
        for i, item in enumerate(items):
            state = {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}
            body(scope | {name: item, "loop": state}, out)
    return loop


@functools.cache
def compile_template(template: str) -> Callable[..., tuple[str, Spans]]:
    """A function of the template's values that returns the text and the (start, end)
    spans, in code points, that stand inside ``{% generation %}``."""
    write = _writer(_Blocks(template).nodes)

    def render(**values: object) -> tuple[str, Spans]:
        out = _Output()
        write(values, out)
        return "".join(out.parts), out.spans
    return render
