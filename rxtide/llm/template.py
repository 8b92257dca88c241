"""A sandboxed chat template language that is parsed into an AST, constant-folded, and compiled into closures.

A template is text with tags. Delimiters with a hyphen, such as ``{%-`` and ``-%}``, also strip adjacent whitespace:

- ``{{ expression }}`` outputs a value, and ``{# ... #}`` is a comment.
- ``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% endif %}`` define conditionals.
- ``{% for message in messages %} ... {% endfor %}`` must appear exactly once, at the top level. Its body can use
  ``message.role``, ``message.content``, ``loop.index0``, ``loop.first``, ``loop.last`` and ``loop.length``.
- ``{% generation %} ... {% endgeneration %}`` marks the text used as the training target.

Expressions use Python syntax, but are limited to literals, named constants, those six variables and the operators
and functions listed below. Nothing is passed to ``eval``, and object attributes are not accessible. Because a turn
depends only on its own message and position, a long conversation can be rendered in independent chunks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote

TAG_PATTERN = re.compile(r"\{(?:\{|([%#]))(-?)(.*?)(-?)(?(1)\1|\})\}", re.DOTALL)
LOOP_CLAUSE = "message in messages"
CONTROL_START_PATTERN = re.compile(r"<(\\*)\|")
ESCAPED_START_PATTERN = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Escape control tokens by inserting a backslash into every ``<|``, including those that are already escaped."""
    return CONTROL_START_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_START_PATTERN.sub(r"<\1|", text)


FUNCTIONS = {
    "escape": escape,
    "quote": quote,
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.Gt: operator.gt,
    ast.In: lambda item, container: item in container,
    ast.Not: operator.not_,
}
# Must match the order of the turn tuple passed to the compiled closures.
VARIABLES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.first",
    "loop.last",
    "loop.length",
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct that the sandbox does not allow."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    place: int


class Apply(NamedTuple):
    function: Callable
    operands: tuple


class Conditional(NamedTuple):
    """A conditional statement or expression."""

    test: Any
    then: Any
    otherwise: Any


class Write(NamedTuple):
    value: Any


class Block(NamedTuple):
    statements: tuple


class Generation(NamedTuple):
    body: Any


Node = Constant | Variable | Apply | Conditional | Write | Block | Generation


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its generation spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class Template:
    """A compiled template. ``trees`` holds the constant-folded ASTs before, inside and after the message loop."""

    def __init__(self, source: str, **constants: str | int | bool):
        self.trees = [fold(tree) for tree in parse(source, constants)]
        self._before, self._each, self._after = map(generate, self.trees)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_index: int = 0,
        n_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, content) turns and return the text and its generation spans.

        To render a chunk of a conversation, pass its offset as ``first_index`` and the total turn count as ``n_turns``.
        """
        n_turns = len(turns) if n_turns is None else n_turns
        buffer = RenderBuffer()
        if first_index == 0:
            self._before((), buffer)
        for index, (role, content) in enumerate(turns, first_index):
            self._each(
                (role, content, index, index == 0, index == n_turns - 1, n_turns),
                buffer,
            )
        if first_index + len(turns) == n_turns:
            self._after((), buffer)
        return "".join(buffer.pieces), buffer.spans


def parse(source: str, constants: Mapping[str, Any]) -> tuple[Node, Node, Node]:
    """Parse a template into ASTs for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    global_scope = {name: Constant(value) for name, value in constants.items()}
    before, _, loop_clause = _block(tokens, global_scope, "for")
    if loop_clause.split() != LOOP_CLAUSE.split():
        raise TemplateError(f"The only loop is 'for {LOOP_CLAUSE}'.")
    loop_scope = global_scope | {
        name: Variable(index) for index, name in enumerate(VARIABLES)
    }
    return (
        before,
        _block(tokens, loop_scope, "endfor")[0],
        _block(tokens, global_scope, "the end")[0],
    )


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent constant writes."""
    match node:
        case Apply(function, operands):
            operands = tuple(map(fold, operands))
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(function(*(operand.value for operand in operands)))
            return Apply(function, operands)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Write(inner) | Generation(inner):
            return type(node)(fold(inner))
        case Block(statements):
            merged = []
            for folded in map(fold, statements):
                for statement in (
                    folded.statements if isinstance(folded, Block) else [folded]
                ):
                    match merged[-1:], statement:
                        case [Write(Constant(first))], Write(Constant(second)):
                            merged[-1] = Write(Constant(f"{first}{second}"))
                        case _:
                            merged.append(statement)
            return merged[0] if len(merged) == 1 else Block(tuple(merged))
    return node


def generate(node: Node) -> Callable[[tuple, RenderBuffer], Any]:
    """Compile an expression or statement node into a closure that takes a turn and a render buffer."""
    match node:
        case Constant(value):
            return lambda turn, buffer: value
        case Variable(index):
            return lambda turn, buffer: turn[index]
        case Apply(function, operands):
            evaluators = list(map(generate, operands))
            return lambda turn, buffer: function(
                *[evaluate(turn, buffer) for evaluate in evaluators]
            )
        case Conditional():
            test, then, otherwise = map(generate, node)
            return lambda turn, buffer: (then if test(turn, buffer) else otherwise)(
                turn, buffer
            )
        case Write(value):
            evaluate = generate(value)
            return lambda turn, buffer: buffer.write(str(evaluate(turn, buffer)))
        case Block(statements):
            steps = list(map(generate, statements))
            return lambda turn, buffer: [step(turn, buffer) for step in steps]
    body = generate(node.body)

    def render_generation(turn: tuple, buffer: RenderBuffer) -> None:
        start = buffer.length
        n_prior_spans = len(buffer.spans)
        body(turn, buffer)
        buffer.spans[n_prior_spans:] = [(start, buffer.length)]

    return render_generation


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. The kind is a tag's keyword, or a phrase that cannot collide with a keyword."""
    position, trim_start = 0, False
    for tag in [*TAG_PATTERN.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if trim_start else text
        if text := text.rstrip() if tag and tag[2] else text:
            yield "plain text", text
        if tag:
            position, trim_start = tag.end(), bool(tag[4])
            if tag[1] is None:
                yield "an expression", tag[3]
            elif tag[1] == "%":
                yield re.fullmatch(r"\s*(\w*)(.*)", tag[3], re.DOTALL).groups()
    yield "the end", ""


def _block(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node], *terminators: str
) -> tuple[Block, str, str]:
    """Parse statements up to one of ``terminators``. Return the block and the terminator's kind and content."""
    statements = []
    while True:
        kind, content = next(tokens)
        if kind in terminators:
            return Block(tuple(statements)), kind, content
        match kind:
            case "plain text":
                statements.append(Write(Constant(content)))
            case "an expression":
                statements.append(Write(_parse_expression(content, scope)))
            case "if":
                statements.append(_parse_conditional(content, tokens, scope))
            case "generation":
                statements.append(Generation(_block(tokens, scope, "endgeneration")[0]))
            case _:
                raise TemplateError(
                    f"Expected {' or '.join(map(repr, terminators))}, but found {kind!r}."
                )


def _parse_conditional(
    test: str, tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node]
) -> Conditional:
    then, terminator, next_test = _block(tokens, scope, "elif", "else", "endif")
    if terminator == "elif":
        otherwise = _parse_conditional(next_test, tokens, scope)
    else:
        otherwise = (
            _block(tokens, scope, "endif")[0] if terminator == "else" else Block(())
        )
    return Conditional(_parse_expression(test, scope), then, otherwise)


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def convert(expr: ast.AST) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in scope:
                return scope[ast.unparse(expr)]
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return Apply(FUNCTIONS[name], (convert(argument),))
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return Apply(OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return Apply(OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.BoolOp(op, [left, *others]):
                first = convert(left)
                rest = convert(ast.BoolOp(op, others) if others[1:] else others[0])
                return (
                    Conditional(first, rest, first)
                    if isinstance(op, ast.And)
                    else Conditional(first, first, rest)
                )
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
        raise TemplateError(f"{ast.unparse(expr)!r} is not allowed here.")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source!r} is not an expression.") from error
