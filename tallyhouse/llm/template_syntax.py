"""Syntax tree and parser for a small Jinja-style template language.

``{{ value }}`` writes a value, and ``{# ... #}`` is a comment. The tags are ``{% if %}`` with ``elif`` and ``else``,
``{% for name in values %}``, ``{% set name = value %}``, and ``{% generation %}``, which marks the training target.
A ``-`` just inside a delimiter strips the adjacent whitespace.

Expressions support literals, lists, ``a.b``, ``a[b]``, ``a | filter(b)``, ``+ - ~ %``, comparisons, ``in``, ``not``,
``and``, ``or`` and ``a if b else c``. There are no function calls, so a template can access only the values passed in.
"""

import re
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or references something outside the sandbox."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    operation: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """The expression ``then if test else otherwise``. A ``None`` branch evaluates to the value of ``test``."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


Expression = Const | Name | Call | Conditional


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    values: Expression
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Write | Assign | If | For | Generation
Block = tuple[Statement, ...]

_TAG_START = re.compile(r"\{([{%#])(-?)")
_COMMENT = re.compile(r".*?(?:-#\}\s*|#\})", re.DOTALL)
_TOKEN = re.compile(
    r"""\s*(?:-(\}\}|%\})\s*|(\}\}|%\}|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[=!<>]=|[-+~%|.,()\[\]<>=]))""",
    re.DOTALL | re.ASCII,
)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_KEYWORDS = {"true": True, "false": False, "none": None}
_NOT_PRECEDENCE = 3
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not"), 4),
}
_PRECEDENCE |= {"~": 5, "+": 6, "-": 6, "%": 7}
_END_OF_TEMPLATE = "the end of the template"


def parse(source: str) -> Block:
    parser = _Parser(_tokenize(source))
    block = parser.block()
    parser.expect(_END_OF_TEMPLATE)
    return block


def _tokenize(source: str) -> list[str | Const]:
    """Split ``source`` into ``Const`` nodes for plain text and string tokens for tags."""
    tokens, position = [], 0
    while tag_start := _TAG_START.search(source, position):
        text = source[position : tag_start.start()]
        tokens.append(Const(text.rstrip() if tag_start[2] else text))
        pattern, position = _COMMENT if tag_start[1] == "#" else _TOKEN, tag_start.end()
        if pattern is _TOKEN:
            tokens.append("{" + tag_start[1])
        while True:
            if not (token_match := pattern.match(source, position)):
                raise TemplateError(
                    f"Cannot read the template from {source[tag_start.start() : position + 20]!r}."
                )
            position = token_match.end()
            tokens.extend(filter(None, token_match.groups()))
            if pattern is _COMMENT or tokens[-1] in ("}}", "%}"):
                break
    return [*tokens, Const(source[position:]), _END_OF_TEMPLATE]


class _Parser:
    def __init__(self, tokens: list[str | Const]):
        self._ahead = tokens[::-1]

    def accept(self, *tokens: str) -> bool:
        matches = self._ahead[-len(tokens) :] == list(reversed(tokens))
        if matches:
            del self._ahead[-len(tokens) :]
        return matches

    def expect(self, *tokens: str) -> None:
        if not self.accept(*tokens):
            found = " ".join(
                token for token in self._ahead[:-3:-1] if isinstance(token, str)
            )
            raise TemplateError(f"Expected {' '.join(tokens)} but found {found}.")

    def name(self) -> str:
        token = self._ahead.pop()
        if not token[0].isalpha() or not token.isidentifier():
            raise TemplateError(f"Expected a name but found {token}.")
        return token

    def block(self) -> Block:
        statements = []
        while (statement := self.statement()) is not None:
            statements.append(statement)
        return tuple(statements)

    def body(self, end_tag: str) -> Block:
        self.expect("%}")
        block = self.block()
        self.expect("{%", end_tag, "%}")
        return block

    def statement(self) -> Statement | None:
        if isinstance(self._ahead[-1], Const):
            return Write(self._ahead.pop())
        if self.accept("{{"):
            return Write(self.expression_before("}}"))
        if self.accept("{%", "set"):
            name = self.name()
            self.expect("=")
            return Assign(name, self.expression_before("%}"))
        if self.accept("{%", "if"):
            return self.conditional()
        if self.accept("{%", "for"):
            name = self.name()
            self.expect("in")
            return For(name, self.expression(), self.body("endfor"))
        if self.accept("{%", "generation"):
            return Generation(self.body("endgeneration"))
        return None

    def conditional(self) -> If:
        test = self.expression_before("%}")
        then = self.block()
        if self.accept("{%", "elif"):
            return If(test, then, (self.conditional(),))
        if self.accept("{%", "else"):
            return If(test, then, self.body("endif"))
        self.expect("{%", "endif", "%}")
        return If(test, then, ())

    def expression_before(self, terminator: str) -> Expression:
        value = self.expression()
        self.expect(terminator)
        return value

    def expressions_before(self, terminator: str) -> tuple[Expression, ...]:
        values = []
        while not self.accept(terminator):
            if values:
                self.expect(",")
            values.append(self.expression())
        return tuple(values)

    def expression(self) -> Expression:
        value = self.binary(0)
        return (
            Conditional(self.expression_before("else"), value, self.expression())
            if self.accept("if")
            else value
        )

    def binary(self, parent_precedence: int) -> Expression:
        """Parse left-associative operators that bind more tightly than ``parent_precedence``."""
        left = (
            Call("not", (self.binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self.postfixed()
        )
        while (precedence := _PRECEDENCE.get(self._ahead[-1], 0)) > parent_precedence:
            match self._ahead.pop():
                case "or":
                    left = Conditional(left, None, self.binary(precedence))
                case "and":
                    left = Conditional(left, self.binary(precedence), None)
                case "not":
                    self.expect("in")
                    left = Call("not", (Call("in", (left, self.binary(precedence))),))
                case operation:
                    left = Call(operation, (left, self.binary(precedence)))
        return left

    def postfixed(self) -> Expression:
        value = self.primary()
        while True:
            if self.accept("."):
                value = Call("[]", (value, Const(self.name())))
            elif self.accept("["):
                value = Call("[]", (value, self.expression_before("]")))
            elif self.accept("|"):
                value = Call(
                    f"|{self.name()}",
                    (
                        value,
                        *(self.expressions_before(")") if self.accept("(") else ()),
                    ),
                )
            else:
                return value

    def primary(self) -> Expression:
        if self.accept("("):
            return self.expression_before(")")
        if self.accept("["):
            return Call("list", self.expressions_before("]"))
        if self.accept("-"):
            return Call("-", (Const(0), self.primary()))
        if self._ahead[-1].isdigit():
            return Const(int(self._ahead.pop()))
        if self._ahead[-1][0] in "'\"":
            return Const(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    self._ahead.pop()[1:-1],
                )
            )
        name = self.name()
        return (
            Const(_KEYWORDS[name.lower()]) if name.lower() in _KEYWORDS else Name(name)
        )
