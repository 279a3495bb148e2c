"""Apply constant folding to a template's syntax tree and compile the result into nested Python closures.

Nothing is passed to ``eval`` and no attribute of a value is ever read: a template can use only ``OPERATIONS``.

Conversation turns are accessible only through one top-level ``{% for turn in messages %}``, and assignments in a
loop are scoped to the iteration. Any range of turns can therefore be rendered independently, on any executor.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

from tallyhouse.llm.template_syntax import (
    Call,
    Assign,
    Block,
    Conditional,
    Const,
    Expression,
    For,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    parse,
)

MESSAGES = Name("messages")


def escape(text: str, controls: Sequence[str]) -> str:
    """Double every backslash and escape every control string by inserting a backslash after its first character."""
    if any(len(control) < 2 or "\\" in control for control in controls):
        raise TemplateError(
            "A control string needs two characters or more, and no backslash."
        )
    text = text.replace("\\", "\\\\")
    for control in controls:
        if control in text:
            text = re.sub(
                f"{re.escape(control[0])}(?={re.escape(control[1:])})", r"\g<0>\\", text
            )
    return text


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return an item from a dict, list, tuple or string, or ``None`` if it is missing."""
    if isinstance(container, dict):
        return container.get(key)
    is_indexable = isinstance(container, str | tuple | list) and isinstance(key, int)
    return (
        container[key]
        if is_indexable and -len(container) <= key < len(container)
        else None
    )


OPERATIONS: Mapping[str, Callable] = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _as_text(left) + _as_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *values: values,
    "|default": lambda value, fallback: fallback if value is None else value,
    "|escape": escape,
    "|join": lambda values, separator="": str.join(separator, map(_as_text, values)),
    "|length": len,
    "|lower": str.lower,
    "|replace": str.replace,
    "|title": str.title,
    "|trim": str.strip,
    "|upper": str.upper,
}


class RenderOutput:
    """Rendered text and the ``spans`` written by ``generation`` blocks, in code points with the end exclusive."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Scope = dict[str, object]
Renderer = Callable[[Scope, RenderOutput], None]


class Template:
    """A compiled template. ``constants`` are inlined; ``turn_count`` is the only other predefined variable."""

    def __init__(self, source: str, **constants: object):
        symbols = {name: Const(value) for name, value in constants.items()} | {
            "turn_count": Name("turn_count")
        }
        self.tree = _fold_block(parse(source), symbols, outermost=True)
        loop_indices = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, For) and node.values == MESSAGES
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one outermost loop over messages."
            )
        (loop_index,) = loop_indices
        self._before, self._after = _compile_block(
            self.tree[:loop_index]
        ), _compile_block(self.tree[loop_index + 1 :])
        self._passes = _compile_loop_iterations(self.tree[loop_index])

    def render(
        self, turns: Sequence[dict], start_index: int = 0, turn_count: int | None = None
    ) -> RenderOutput:
        """Render a full conversation, or the slice of its ``turn_count`` turns that begins at ``start_index``."""
        turn_count = len(turns) if turn_count is None else turn_count
        scope = {"turn_count": turn_count}
        output = RenderOutput()
        self._before(scope, output if start_index == 0 else RenderOutput())
        self._passes(scope, output, turns, start_index, turn_count)
        if start_index + len(turns) == turn_count:
            self._after(scope, output)
        return output


def _fold_expression(node: Expression, symbols: dict[str, Expression]) -> Expression:
    """Constant-fold ``node``. ``symbols`` maps each defined name to its constant, or to itself if it has none."""
    match node:
        case Name(name):
            if name not in symbols:
                raise TemplateError(f"The name {name} cannot be used here.")
            return symbols[name]
        case Call(operation, arguments):
            if operation not in OPERATIONS:
                raise TemplateError(f"There is no filter {operation[1:]}.")
            arguments = tuple(
                _fold_expression(argument, symbols) for argument in arguments
            )
            if not all(isinstance(argument, Const) for argument in arguments):
                return Call(operation, arguments)
            try:
                return Const(
                    OPERATIONS[operation](*(argument.value for argument in arguments))
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"Cannot apply {operation}: {error}.") from error
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, symbols)
            if isinstance(test, Const):
                return _fold_expression(
                    (then if test.value else otherwise) or test, symbols
                )
            return Conditional(
                test,
                then and _fold_expression(then, symbols),
                otherwise and _fold_expression(otherwise, symbols),
            )
    return node


def _fold_block(
    block: Block, symbols: dict[str, Expression], outermost: bool = False
) -> Block:
    """Constant-fold each statement and merge adjacent constant writes."""
    folded = []
    for statement in (
        result for node in block for result in _fold_statement(node, symbols, outermost)
    ):
        match folded[-1:], statement:
            case _, Write(Const("" | None)):
                pass
            case [Write(Const(previous))], Write(Const(current)):
                folded[-1] = Write(Const(f"{previous}{current}"))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(
    node: Statement, symbols: dict[str, Expression], outermost: bool
) -> Iterator[Statement]:
    match node:
        case Write(value):
            yield Write(_fold_expression(value, symbols))
        case Assign(name, value):
            value = _fold_expression(value, symbols)
            symbols[name] = value if isinstance(value, Const) else Name(name)
            if not isinstance(value, Const):
                yield Assign(name, value)
        case If(test, then, otherwise):
            test = _fold_expression(test, symbols)
            if isinstance(test, Const):
                yield from _fold_block(
                    then if test.value else otherwise, symbols, outermost
                )
            else:
                yield If(test, *_fold_branches([then, otherwise], symbols))
        case For(name, values, body):
            values = (
                values
                if outermost and values == MESSAGES
                else _fold_expression(values, symbols)
            )
            yield For(
                name,
                values,
                _fold_block(body, symbols | {name: Name(name), "loop": Name("loop")}),
            )
        case Generation(body):
            yield Generation(_fold_block(body, symbols))


def _fold_branches(
    branches: list[Block], symbols: dict[str, Expression]
) -> list[Block]:
    """Constant-fold the branches of a conditional.

    A name rebound in any branch is no longer constant afterwards, so every branch must assign it at runtime.
    """
    branch_scopes = [dict(symbols) for _ in branches]
    folded = [
        _fold_block(branch, scope) for branch, scope in zip(branches, branch_scopes)
    ]
    for name in sorted(set().union(*branch_scopes)):
        if any(scope.get(name) is not symbols.get(name) for scope in branch_scopes):
            symbols[name] = Name(name)
            for index, scope in enumerate(branch_scopes):
                if isinstance(value := scope.get(name, Const(None)), Const):
                    folded[index] += (Assign(name, value),)
    return folded


def _compile_expression(node: Expression) -> Callable[[Scope], object]:
    match node:
        case Const(value):
            return lambda _: value
        case Name(name):
            return operator.itemgetter(name)
        case Call(operation, arguments):
            function = OPERATIONS[operation]
            operands = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[operand(scope) for operand in operands])
        case Conditional(test, then, otherwise):
            evaluate_test = _compile_expression(test)
            if_true = then and _compile_expression(then)
            if_false = otherwise and _compile_expression(otherwise)

            def evaluate_conditional(scope: Scope) -> object:
                test_value = evaluate_test(scope)
                branch = if_true if test_value else if_false
                return branch(scope) if branch else test_value

            return evaluate_conditional


def _compile_block(block: Block) -> Renderer:
    renderers = [_compile_statement(statement) for statement in block]

    def run(scope: Scope, output: RenderOutput) -> None:
        for renderer in renderers:
            renderer(scope, output)

    return run


def _compile_loop_iterations(
    loop: For,
) -> Callable[[Scope, RenderOutput, Sequence, int, int], None]:
    render_body = _compile_block(loop.body)

    def run(
        scope: Scope,
        output: RenderOutput,
        values: Sequence,
        start_index: int,
        length: int,
    ) -> None:
        for index, value in enumerate(values, start_index):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == length - 1,
            }
            render_body(scope | {loop.name: value, "loop": loop_context}, output)

    return run


def _compile_statement(node: Statement) -> Renderer:
    match node:
        case Write(value):
            evaluate = _compile_expression(value)

            def run(scope: Scope, output: RenderOutput) -> None:
                output.pieces.append(_as_text(evaluate(scope)))
                output.length += len(output.pieces[-1])

        case Assign(name, value):
            evaluate = _compile_expression(value)

            def run(scope: Scope, output: RenderOutput) -> None:
                scope[name] = evaluate(scope)

        case If(test, then, otherwise):
            evaluate, if_true, if_false = (
                _compile_expression(test),
                _compile_block(then),
                _compile_block(otherwise),
            )

            def run(scope: Scope, output: RenderOutput) -> None:
                (if_true if evaluate(scope) else if_false)(scope, output)

        case For(_, values, _):
            evaluate, render_loop = _compile_expression(
                values
            ), _compile_loop_iterations(node)

            def run(scope: Scope, output: RenderOutput) -> None:
                items = evaluate(scope) or ()
                render_loop(scope, output, items, 0, len(items))

        case Generation(body):
            render_body = _compile_block(body)

            def run(scope: Scope, output: RenderOutput) -> None:
                start = output.length
                n_prior_spans = len(output.spans)
                render_body(scope, output)
                output.spans[n_prior_spans:] = [(start, output.length)]

    return run
