"""A small sandboxed language for chat templates, compiled to Python closures.

A template is text with these tags; a ``-`` just inside a tag strips the adjacent whitespace.

    {{ expression }}                       {# comment #}
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}      exactly once, at the top level
    {% generation %} {% endgeneration %}            marks text the model is trained to generate

Expressions support strings, integers, ``true`` and ``false``, the constants passed to the compiler,
the operators and functions in ``OPERATIONS``, and ``and``, ``or`` and ``x if c else y``. The loop
also exposes ``message.role``, ``message.content`` and the ``LOOP_FIELDS`` of ``loop``. Every name
is resolved at parse time and nothing is passed to ``eval``, so a template cannot access any other
object, and rendering time is linear in the size of the conversation.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

LOOP_FIELDS = ("index", "index0", "first", "last", "length")

OPERATIONS: dict[str, Callable] = {
    "Add": operator.add,
    "Sub": operator.sub,
    "Mod": lambda a, b: operator.index(a) % b,
    "Eq": operator.eq,
    "NotEq": operator.ne,
    "Lt": operator.lt,
    "LtE": operator.le,
    "Gt": operator.gt,
    "GtE": operator.ge,
    "In": lambda a, b: a in b,
    "NotIn": lambda a, b: a not in b,
    "Not": operator.not_,
    "List": lambda *items: items,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
}

_QUOTED_STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*" """.strip()
_TAG_PATTERN = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{(?:{_QUOTED_STRING_PATTERN}|[^'\"])*?\}}\}}|\{{%(?:{_QUOTED_STRING_PATTERN}|[^'\"])*?%\}})",
    re.DOTALL,
)


class TemplateError(ValueError):
    """The template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    operation: str
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order."""

    parts: tuple


@dataclass(frozen=True)
class Generation:
    body: "Node"


Node = Constant | Variable | Call | Conditional | Block | Generation


@dataclass
class OutputBuffer:
    """Accumulates rendered text and the code point spans covered by generation tags."""

    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Writer = Callable[[Mapping, OutputBuffer], None]


@dataclass(frozen=True)
class Template:
    """A compiled template, split around its loop so any range of turns renders independently."""

    opening: Writer
    turn: Writer
    closing: Writer

    def write_turn(
        self, output: OutputBuffer, role: str, content: str, index: int, num_turns: int
    ) -> None:
        """Render turn ``index`` (0-based), adding the opening if first and the closing if last."""
        is_first = index == 0
        is_last = index == num_turns - 1
        scope = dict(zip(LOOP_FIELDS, (index + 1, index, is_first, is_last, num_turns)))
        if is_first:
            self.opening({}, output)
        self.turn({**scope, "role": role, "content": content}, output)
        if is_last:
            self.closing({}, output)


def compile_template(source: str, **constants: str | int | bool) -> Template:
    """Parse a template, apply constant folding, and compile it to closures."""
    return Template(
        *(_compile_writer(fold(tree)) for tree in parse(source, **constants))
    )


def parse(source: str, **constants: str | int | bool) -> tuple[Node, Node, Node]:
    """Parse a template into syntax trees for its opening, loop body and closing."""
    parser = _Parser(source, constants)
    opening, _, header = parser.block("for")
    loop_match = re.fullmatch(r"(\w+)\s+in\s+messages", header)
    if not loop_match:
        raise TemplateError(f"The loop must run over messages, not: {header}")
    parser.fields = {loop_match[1]: ("role", "content"), "loop": LOOP_FIELDS}
    turn, _, _ = parser.block("endfor")
    parser.fields = {}
    closing, _, _ = parser.block("the end")
    return opening, turn, closing


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (type, content) tokens, where type is ``plain text``, ``{{`` or a tag keyword."""
    segments = _TAG_PATTERN.split(source)
    tags = segments[1::2]
    for previous_tag, text, tag in zip(["", *tags], segments[::2], [*tags, ""]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in: {text}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "plain text", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", tag_body
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
    yield "the end", ""


class _Parser:
    def __init__(self, source: str, constants: Mapping):
        self.tokens = _tokenize(source)
        self.constants = {"true": True, "false": False, **constants}
        self.fields: dict[str, tuple[str, ...]] = {}

    def block(self, *end_keywords: str) -> tuple[Block, str, str]:
        """Parse up to one of ``end_keywords``; return the block, that keyword and its content."""
        parts = []
        while True:
            keyword, content = next(self.tokens)
            if keyword in end_keywords:
                return Block(tuple(parts)), keyword, content
            match keyword:
                case "plain text":
                    parts.append(Constant(content))
                case "{{":
                    parts.append(self.expression(content))
                case "if":
                    parts.append(self.choice(content))
                case "generation":
                    parts.append(Generation(self.block("endgeneration")[0]))
                case _:
                    raise TemplateError(
                        f"Expected {' or '.join(end_keywords)}, but found {keyword}."
                    )

    def choice(self, test: str) -> Conditional:
        then, keyword, content = self.block("elif", "else", "endif")
        if keyword == "elif":
            return Conditional(self.expression(test), then, self.choice(content))
        otherwise = self.block("endif")[0] if keyword == "else" else Constant("")
        return Conditional(self.expression(test), then, otherwise)

    def expression(self, source: str) -> Node:
        try:
            return self.allowed(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"Not an expression: {source}") from error

    def allowed(self, node: ast.AST) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self.constants:
                return Constant(self.constants[name])
            case ast.Attribute(ast.Name(object_name), name) | ast.Subscript(
                ast.Name(object_name), ast.Constant(name)
            ) if name in self.fields.get(object_name, ()):
                return Variable(name)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self.allowed, (test, then, otherwise)))
            case ast.BoolOp(op, [first, *others]):
                first = self.allowed(first)
                rest = self.allowed(
                    others[0] if len(others) == 1 else ast.BoolOp(op, others)
                )
                return Conditional(
                    first, *((rest, first) if type(op) is ast.And else (first, rest))
                )
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                return self.call(type(op).__name__, left, right)
            case ast.UnaryOp(op, operand):
                return self.call(type(op).__name__, operand)
            case ast.List(items):
                return self.call("List", *items)
            case ast.Call(ast.Name(name), [argument], []):
                return self.call(name, argument)
        raise TemplateError(f"Not allowed here: {ast.unparse(node)}")

    def call(self, operation: str, *arguments: ast.AST) -> Call:
        if operation not in OPERATIONS:
            raise TemplateError(f"Unknown operation: {operation}")
        return Call(operation, tuple(map(self.allowed, arguments)))


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches, and merge adjacent literals."""
    match node:
        case Call(operation, arguments):
            call = Call(operation, tuple(map(fold, arguments)))
            is_constant = all(
                isinstance(argument, Constant) for argument in call.arguments
            )
            return Constant(_compile_evaluator(call)({})) if is_constant else call
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Generation(body):
            return Generation(fold(body))
        case Block(parts):
            return _concat_nodes(map(fold, parts))
    return node


def _concat_nodes(nodes: Iterator[Node]) -> Node:
    parts = []
    for node in nodes:
        for part in node.parts if isinstance(node, Block) else (node,):
            if parts and isinstance(part, Constant) and isinstance(parts[-1], Constant):
                parts[-1] = Constant(f"{parts[-1].value}{part.value}")
            elif part != Constant(""):
                parts.append(part)
    return parts[0] if len(parts) == 1 else Block(tuple(parts))


def _compile_evaluator(node: Node) -> Callable[[Mapping], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            return operator.itemgetter(name)
        case Conditional():
            test, then, otherwise = map(
                _compile_evaluator, (node.test, node.then, node.otherwise)
            )
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
    function = OPERATIONS[node.operation]
    arguments = [*map(_compile_evaluator, node.arguments)]

    def evaluate_call(scope: Mapping) -> object:
        try:
            return function(*(argument(scope) for argument in arguments))
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"{node.operation} failed: {error}") from error

    return evaluate_call


def _compile_writer(node: Node) -> Writer:
    match node:
        case Block(parts):
            writers = [*map(_compile_writer, parts)]

            def write_block(scope: Mapping, output: OutputBuffer) -> None:
                for write in writers:
                    write(scope, output)

            return write_block
        case Generation(body):
            write_body = _compile_writer(body)

            def write_generation(scope: Mapping, output: OutputBuffer) -> None:
                start = output.length
                span_index = len(output.spans)
                write_body(scope, output)
                output.spans[span_index:] = [(start, output.length)]

            return write_generation
        case Conditional():
            test = _compile_evaluator(node.test)
            then = _compile_writer(node.then)
            otherwise = _compile_writer(node.otherwise)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
    evaluate = _compile_evaluator(node)
    return lambda scope, output: output.write(str(evaluate(scope)))
