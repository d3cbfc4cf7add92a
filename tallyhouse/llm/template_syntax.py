"""AST nodes and parser for chat templates.

    {{ expression }}                      output a value
    {% set name = expression %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}      text the model is trained to generate
    {# comment #}

A `-` just inside a delimiter strips the whitespace outside it. Expressions support strings,
integers, `true`, `false`, `none`, lists, names, `value.field`, `value['field']`, `value | filter`,
`+ - % ~`, comparisons, `in`, `not`, `and`, `or` and `a if test else b`, but not function calls.
"""

import ast
import re
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported operation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to operands. Filter names are prefixed with `|`."""

    function: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Name | Apply | Conditional


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    body: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Output | Assign | If | MessageLoop | Generation
Block = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_BODY = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_BODY}\}}\}}|\{{%{_TAG_BODY}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S")
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_END = "end of template"


def parse(source: str) -> Block:
    """Parse a template into a block of statements."""
    return _Parser(_tokenize(source)).block(until=())


def _tokenize(source: str) -> list[str]:
    """Tokenize a template, converting literal text between tags into string output tags."""
    parts, tokens = ["", *_TAG.split(source), ""], []
    for prev_tag, text, tag in zip(parts[:-1:2], parts[1::2], parts[2::2], strict=True):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        if text:
            tokens += ["{{", repr(text), "}}"]
        if tag and not tag.startswith("{#"):
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-")
            tokens += [tag[:2], *_TOKEN.findall(tag_body), tag[-2:]]
    return tokens


class _Parser:
    def __init__(self, tokens: list[str]):
        self._ahead = [_END, *reversed(tokens)]

    def block(self, until: tuple[str, ...]) -> Block:
        """Parse statements up to a tag keyword in `until`, or to the end if `until` is empty."""
        statements = []
        while until or self._ahead[-1] != _END:
            if self._expect("{{", "{%") == "{{":
                statements.append(Output(self._expression()))
                self._expect("}}")
            elif self._ahead[-1] in until:
                break
            else:
                statements.append(self._statement())
                self._expect("%}")
        return tuple(statements)

    def _statement(self) -> Statement:
        keyword = self._expect("set", "if", "for", "generation")
        if keyword == "if":
            return self._conditional()
        if keyword == "generation":
            return Generation(self._body("endgeneration"))
        name = self._name()
        if keyword == "set":
            self._expect("=")
            return Assign(name, self._expression())
        self._expect("in")
        self._expect("messages")
        return MessageLoop(name, self._body("endfor"))

    def _conditional(self) -> If:
        test = self._expression()
        self._expect("%}")
        body = self.block(until=("elif", "else", "endif"))
        keyword = self._ahead.pop()
        if keyword == "elif":
            return If(test, body, (self._conditional(),))
        return If(test, body, self._body("endif") if keyword == "else" else ())

    def _body(self, end_keyword: str) -> Block:
        self._expect("%}")
        body = self.block(until=(end_keyword,))
        self._expect(end_keyword)
        return body

    def _expression(self) -> Expression:
        value = self._either()
        if not self._accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, left, self._either()) if self._accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), left) if self._accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        value = self._binary(level + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _postfix(self) -> Expression:
        value = self._atom()
        while token := self._accept(".", "[", "|"):
            if token == ".":
                value = Apply("[]", (value, Constant(self._name())))
            elif token == "[":
                value = Apply("[]", (value, self._expression()))
                self._expect("]")
            else:
                name = self._name()
                value = Apply(
                    f"|{name}",
                    (value, *(self._items(")") if self._accept("(") else ())),
                )
        return value

    def _atom(self) -> Expression:
        if self._accept("["):
            return Apply("list", self._items("]"))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        if re.fullmatch(rf"{_STRING}|[0-9]+", self._ahead[-1]):
            try:
                return Constant(ast.literal_eval(self._ahead.pop()))
            except SyntaxError as error:
                raise TemplateError(f"bad literal: {error.msg}") from error
        name = self._name()
        return (
            Constant(_KEYWORD_VALUES[name]) if name in _KEYWORD_VALUES else Name(name)
        )

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        if not self._ahead[-1].isidentifier():
            raise TemplateError(f"expected a name but found {self._ahead[-1]}")
        return self._ahead.pop()

    def _accept(self, *tokens: str) -> str | None:
        return self._ahead.pop() if self._ahead[-1] in tokens else None

    def _expect(self, *tokens: str) -> str:
        if self._ahead[-1] not in tokens:
            raise TemplateError(
                f"expected {' or '.join(tokens)} but found {self._ahead[-1]}"
            )
        return self._ahead.pop()
