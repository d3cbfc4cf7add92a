"""Compile chat templates by folding constants and converting the AST into closures.

Templates are sandboxed by construction. They only receive plain values, field access is a
dictionary lookup rather than attribute access, and the allowed operations are in `_FUNCTIONS`.
"""

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from tallyhouse.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

ESCAPE = "\\"


@dataclass
class Rendering:
    """Rendered text and the (start, end) code point spans that count towards the training loss."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        """Append `text` to the output."""
        self.pieces.append(text)
        self.length += len(text)


Scope = dict[str, object]
Step = Callable[[Scope, Rendering], None]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


_FUNCTIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "not": operator.not_,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "[]": lambda record, name: record.get(name) if isinstance(record, dict) else None,
    "list": lambda *items: items,
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": lambda value: len(_to_text(value)),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
}


class ChatTemplate:
    """A compiled template with exactly one loop over `messages`, which must be at the top level.

    A message has a `role` and a `content`; `loop` has `index`, `index0`, `first`, `last` and
    `length`. Variables set in the loop are scoped to one iteration, so any slice of a conversation
    can be rendered independently. The `escape` filter escapes `control_strings`, and `unescape`
    reverses it.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        constants: Mapping[str, str | int | bool | None] | None = None,
    ):
        self._functions = {**_FUNCTIONS, "|escape": _make_escaper(control_strings)}
        bindings = {name: Constant(value) for name, value in (constants or {}).items()}
        self.tree = self._fold_block(parse(source), bindings)
        loop_indices = [
            i for i, node in enumerate(self.tree) if isinstance(node, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over messages at its top level"
            )
        self._message_name = self.tree[loop_indices[0]].name
        self._opening = self._block(self.tree[: loop_indices[0]])
        self._turn = self._block(self.tree[loop_indices[0]].body)
        self._closing = self._block(self.tree[loop_indices[0] + 1 :])

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start_turn: int = 0,
        total_turns: int | None = None,
    ) -> Rendering:
        """Render (role, content) pairs as a full conversation or a slice from `start_turn`."""
        total_turns = start_turn + len(messages) if total_turns is None else total_turns
        scope, out = {}, Rendering()
        self._opening(scope, out if start_turn == 0 else Rendering())
        for index, (role, content) in enumerate(messages, start_turn):
            loop = {
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index + 1 == total_turns,
                "length": total_turns,
            }
            message = {"role": role, "content": content}
            self._turn({**scope, "loop": loop, self._message_name: message}, out)
        if start_turn + len(messages) == total_turns:
            self._closing(scope, out)
        return out

    def _fold_block(self, block: Block, bindings: dict[str, Expression]) -> Block:
        """Constant-fold a block. `bindings` maps each name to its constant or its own `Name`."""
        folded: list[Statement] = []
        for node in (
            result
            for statement in block
            for result in self._fold_statement(statement, bindings)
        ):
            match folded[-1:], node:
                case [Output(Constant(previous))], Output(Constant(current)):
                    folded[-1] = Output(
                        Constant(_to_text(previous) + _to_text(current))
                    )
                case _:
                    folded.append(node)
        return tuple(folded)

    def _fold_statement(
        self, node: Statement, bindings: dict[str, Expression]
    ) -> Iterable[Statement]:
        match node:
            case Output(value):
                return [Output(self._fold(value, bindings))]
            case Assign(name, value):
                value = self._fold(value, bindings)
                bindings[name] = value if isinstance(value, Constant) else Name(name)
                return [Assign(name, value)]
            case Generation(body):
                return [Generation(self._fold_block(body, bindings))]
            case MessageLoop(name, body):
                loop_bindings = {**bindings, "loop": Name("loop"), name: Name(name)}
                return [MessageLoop(name, self._fold_block(body, loop_bindings))]
            case If(test, body, otherwise):
                test = self._fold(test, bindings)
                if isinstance(test, Constant):
                    return self._fold_block(body if test.value else otherwise, bindings)
                then_bindings = dict(bindings)
                else_bindings = dict(bindings)
                node = If(
                    test,
                    self._fold_block(body, then_bindings),
                    self._fold_block(otherwise, else_bindings),
                )
                for name in then_bindings.keys() | else_bindings.keys():
                    bindings[name] = (
                        then_bindings[name]
                        if then_bindings.get(name) is else_bindings.get(name)
                        else Name(name)
                    )
                return [node]

    def _fold(self, node: Expression, bindings: Mapping[str, Expression]) -> Expression:
        match node:
            case Name(name):
                if name not in bindings:
                    raise TemplateError(f"unknown name {name}")
                return bindings[name]
            case Conditional():
                test, then, otherwise = (
                    self._fold(child, bindings)
                    for child in (node.test, node.then, node.otherwise)
                )
                if isinstance(test, Constant):
                    return then if test.value else otherwise
                return Conditional(test, then, otherwise)
            case Apply(function, operands):
                if function not in self._functions:
                    raise TemplateError(f"unknown filter {function}")
                operands = tuple(self._fold(operand, bindings) for operand in operands)
                if not all(isinstance(operand, Constant) for operand in operands):
                    return Apply(function, operands)
                try:
                    return Constant(
                        self._functions[function](
                            *(operand.value for operand in operands)
                        )
                    )
                except (TypeError, ZeroDivisionError) as error:
                    raise TemplateError(f"cannot apply {function}: {error}") from error
        return node

    def _block(self, block: Block) -> Step:
        steps = [self._step(node) for node in block]

        def run_steps(scope: Scope, out: Rendering) -> None:
            for step in steps:
                step(scope, out)

        return run_steps

    def _step(self, node: Statement) -> Step:
        match node:
            case Output(expression):
                evaluate = self._value(expression)
                return lambda scope, out: out.write(_to_text(evaluate(scope)))
            case Assign(name, expression):
                evaluate = self._value(expression)
                return lambda scope, out: scope.update({name: evaluate(scope)})
            case If(test, body, otherwise):
                condition = self._value(test)
                then_step = self._block(body)
                else_step = self._block(otherwise)
                return lambda scope, out: (
                    then_step if condition(scope) else else_step
                )(scope, out)
            case Generation(body):
                render_body = self._block(body)

                def render_with_loss_span(scope: Scope, out: Rendering) -> None:
                    start = out.length
                    num_prior_spans = len(out.loss_spans)
                    render_body(scope, out)
                    out.loss_spans[num_prior_spans:] = [(start, out.length)]

                return render_with_loss_span
        raise TemplateError("the loop over messages must stand at the top level")

    def _value(self, node: Expression) -> Callable[[Scope], object]:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
            case Conditional():
                test, then, otherwise = map(
                    self._value, (node.test, node.then, node.otherwise)
                )
                return lambda scope: then(scope) if test(scope) else otherwise(scope)
            case Apply():
                function = self._functions[node.function]
                operands = [*map(self._value, node.operands)]
                return lambda scope: function(*[operand(scope) for operand in operands])


def unescape(text: str) -> str:
    """Reverse the `escape` filter and return the original text."""
    return re.sub(rf"(?s){re.escape(ESCAPE)}(.)", r"\1", text)


def _make_escaper(control_strings: Sequence[str]) -> Callable[[object], str]:
    """Build the `escape` filter.

    It doubles every backslash and inserts one after the first character of each control string.
    """
    if any(len(control) < 2 or ESCAPE in control for control in control_strings):
        raise TemplateError(
            "control strings need two characters or more, and no backslash"
        )
    first_char_patterns = [
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
    ]
    pattern = re.compile("|".join([re.escape(ESCAPE), *first_char_patterns]))
    return lambda value: pattern.sub(lambda match: match[0] + ESCAPE, _to_text(value))
