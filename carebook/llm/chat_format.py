"""Format conversations with templates compiled to Python closures.

The template language is small and closed: text, ``{{ value }}``, ``{% for x in
list %}``, ``{% if %}/{% elif %}/{% else %}``, and ``{% generation %}`` around what
a model shall learn to write. Values are names, ``name.field`` of given data,
strings, ``==``, ``!=``, ``+``, ``not``, ``and``, ``or`` and the filters below; there
are no calls, attributes or loops other than over given lists.

A template is parsed into a syntax tree, constant parts are folded, and the tree
becomes nested closures that write a conversation and record the code-point
spans under the generation markers.

Control strings inside texts get a backslash after their first character (one
more if they have some), which ``unescape`` takes back. So texts never look like
turn marks, and the output can be read back exactly. Null roles and texts count as empty.
Turns go by number; equal numbers by role, then text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The control strings of the instruction format: turn, instruction and system marks.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")

INSTRUCTION_TEMPLATE = (
    "{% for turn in turns %}{% if turn.role == 'assistant' %}"
    "<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}[INST]{{ turn.role | line | escape }}\n{{ turn.text | escape }}[/INST]{% endif %}{% endfor %}")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def from_one_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "line": one_line, "trim": str.strip}


class TemplateError(ValueError):
    """The template uses something outside the language."""


class Const(NamedTuple):
    value: object


class Name(NamedTuple):
    path: tuple[str, ...]


class Apply(NamedTuple):
    function: Callable
    args: tuple


class Output(NamedTuple):
    value: object


class Loop(NamedTuple):
    name: str
    items: object
    body: list


class Choice(NamedTuple):
    condition: object
    yes: list
    no: list


class Generation(NamedTuple):
    body: list


_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|[+|()]))")
_OPERATORS = {"or": lambda a, b: a or b, "and": lambda a, b: a and b, "==": lambda a, b: a == b,
              "!=": lambda a, b: a != b, "+": lambda a, b: a + b}
_LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


def parse_value(source: str):
    """The syntax tree of an expression, with constant parts already computed."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        m = _TOKEN.match(source, at)
        if not m:
            raise TemplateError(f"cannot read {source[at:]!r}")
        tokens.append(m[0].strip())
        at = m.end()
    tokens.append("")

    def apply(function, *args):
        known = all(isinstance(a, Const) for a in args)
        return Const(function(*(a.value for a in args))) if known else Apply(function, args)

    def level(n: int):
        if n == len(_LEVELS):
            return filtered()
        left = level(n + 1)
        while tokens[0] in _LEVELS[n]:
            left = apply(_OPERATORS[tokens.pop(0)], left, level(n + 1))
        return left

    def filtered():
        value = single()
        while tokens[0] == "|":
            tokens.pop(0)
            if (name := tokens.pop(0)) not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = apply(FILTERS[name], value)
        return value

    def single():
        token = tokens.pop(0)
        if token == "not":
            return apply(lambda a: not a, single())
        if token == "(":
            value = level(0)
            if tokens.pop(0) != ")":
                raise TemplateError("missing )")
            return value
        if token[:1] in ("'", '"') and token:
            return Const(token[1:-1])
        if re.match(r"[A-Za-z_]", token) and token not in _OPERATORS:
            return Name(tuple(token.split(".")))
        raise TemplateError(f"unexpected {token!r} in {source!r}")

    value = level(0)
    if tokens != [""]:
        raise TemplateError(f"unexpected {tokens[0]!r} in {source!r}")
    return value


def parse(template: str) -> list:
    """The folded syntax tree of a template."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)

    def block(*ends: str) -> tuple[list, str]:
        nodes: list = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(Output(parse_value(part[2:-2])))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return folded(nodes), f"{word} {rest}"
                if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                    nodes.append(Loop(m[1], parse_value(m[2]), block("endfor")[0]))
                elif word == "if":
                    nodes += choice(rest)
                elif word == "generation":
                    nodes.append(Generation(block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected {part!r}")
            elif part:
                nodes.append(Output(Const(part)))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return folded(nodes), ""

    def choice(condition: str) -> list:
        test = parse_value(condition)
        yes, end = block("elif", "else", "endif")
        no = choice(end[5:]) if end.startswith("elif") else block("endif")[0] if end.startswith("else") else []
        if isinstance(test, Const):
            return yes if test.value else no
        return [Choice(test, yes, no)]

    return block()[0]


def folded(nodes: list) -> list:
    """Neighbouring constant outputs become one."""
    out: list = []
    for node in nodes:
        if out and all(isinstance(n, Output) and isinstance(n.value, Const) for n in (out[-1], node)):
            out[-1] = Output(Const(str(out[-1].value.value) + str(node.value.value)))
        else:
            out.append(node)
    return out


class Writer:
    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def value_closure(node) -> Callable[[dict], object]:
    if isinstance(node, Const):
        return lambda data: node.value
    if isinstance(node, Name):
        def look_up(data):
            for key in node.path:
                data = data[key]
            return "" if data is None else data
        return look_up
    args = [value_closure(a) for a in node.args]
    return lambda data: node.function(*(a(data) for a in args))


def closure(nodes: list) -> Callable[[dict, Writer], None]:
    """One function that writes all nodes."""
    steps = []
    for node in nodes:
        if isinstance(node, Output):
            value = value_closure(node.value)
            steps.append(lambda data, out, value=value: out.write(str(value(data))))
        elif isinstance(node, Loop):
            def loop(data, out, name=node.name, items=value_closure(node.items), body=closure(node.body)):
                for item in items(data):
                    body({**data, name: item}, out)
            steps.append(loop)
        elif isinstance(node, Choice):
            def choose(data, out, test=value_closure(node.condition), yes=closure(node.yes), no=closure(node.no)):
                (yes if test(data) else no)(data, out)
            steps.append(choose)
        else:
            def mark(data, out, body=closure(node.body)):
                start = out.length
                body(data, out)
                out.spans.append((start, out.length))
            steps.append(mark)

    def run(data, out):
        for step in steps:
            step(data, out)
    return run


@lru_cache(maxsize=32)
def compiled(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns to the formatted text and the spans to learn from."""
    write = closure(parse(template))

    def render(turns):
        out = Writer()
        write({"turns": turns}, out)
        return "".join(out.parts), out.spans
    return render


_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_FORMATTED = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("loss_spans", _SPAN)])
_READ = T.StructType([
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
    T.StructField("loss_text", T.StringType())])


def format_conversations(conversations: DataFrame, template: str = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` (code points, end exclusive)."""
    parse(template)   # reports mistakes before any task starts

    @F.pandas_udf(_FORMATTED)
    def render(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compiled(template)(list(t)) for t in turns], columns=["formatted", "loss_spans"])

    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", render("turns").alias("r")).select("conv_id", "r.*"))


_TURN = re.compile(r"<s>(.*?)</s>|\[INST\](.*?)\n(.*?)\[/INST\]", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation in the instruction format."""
    return [("assistant", unescape(m[1])) if m[1] is not None else (from_one_line(unescape(m[2])), unescape(m[3]))
            for m in _TURN.finditer(formatted)]


@F.pandas_udf(_READ)
def read_back(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
    """``turns`` and ``loss_text`` (all learned text, unescaped, with nothing between) from formatted conversations."""
    return pd.DataFrame({
        "turns": [read_turns(t) for t in formatted],
        "loss_text": ["".join(unescape(t[s["start"]:s["end"]]) for s in spans) for t, spans in zip(formatted, loss_spans)]})
