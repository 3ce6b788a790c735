"""Secrets in source code and configuration, by fixed patterns and by assignment-aware lexing.

Patterns find keys that look like keys. Many secrets do not; what gives them away is the
name that they are assigned to. So texts are also read as name-literal pairs, in the
syntax of common languages and configuration files. A name that is assigned a constant
takes over that constant's literal, wherever in the text the constant is defined. Each
literal is scored by how sensitive its target name is and by how little it looks like a
word or a placeholder.

A bare word is a literal only where a line reads as configuration. In source code it is
an expression, such as a call or another object's member.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Span kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:long,end:long>>"

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Parts of names that hold secrets, with their weights.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 2, "secret": 3, "token": 2, "apikey": 3, "api_key": 3,
    "api-key": 3, "private_key": 3, "access_key": 3, "credential": 2, "auth_key": 3, "client_key": 2,
}
#: Values that stand in for a secret.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|none|null|true|false|todo|changeme|change_me|example.*|your[-_ ].*|<.*>|\$\{.*\}|%.*%)$")
LEAST_SCORE = 5

# Possessive parts and one try per run of name characters keep the time linear in the text's length.
_TARGET = re.compile(
    r"""(?<![A-Za-z0-9_.\-])[0-9.\-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.\-]*+)["']?
        (?:[\x20\t]++(?:as[\x20\t]++)?string\b|\[\w*+\]|\])?+
        (?:[\x20\t]*+(?P<sign>:=|=>|[:=])[\x20\t]*+|(?P<element>>))""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_LITERAL = re.compile(
    r'''"{3}(?P<triple>(?:[^"\\]|\\.|"(?!""))++)"{3}|\'{3}(?P<triple1>(?:[^'\\]|\\.|'(?!''))++)\'{3}
        |"(?P<double>(?:[^"\\\n]|\\.)++)"|'(?P<single>(?:[^'\\\n]|\\.)++)'|`(?P<back>(?:[^`\\]|\\.)++)`
        |(?P<bare>[^\s"'`,;(){}\[\]<>]++)(?P<more>[(\[{]|(?<=-)>)?''',
    re.ASCII | re.DOTALL | re.VERBOSE,
)
#: The text of an element, up to its end tag.
_CONTENT = re.compile(r"[\x20\t]*+(?P<content>[^<>\n]++)</")
#: What may be a type between a colon and an equals sign. It ends at the next colon, so no part is read for two names.
_TYPE = re.compile(r"""((?:[^:=\n"`;{}]++|::)*+)(?:(?<=[\x20\t])=(?![=>~])|=(?=["']))[\x20\t]*+""")
_TYPE_NAME = re.compile(r"(?:&(?:'\w++[\x20\t]++)?)?+(?:[A-Za-z_][\w.:]*+)?+[?*]*+", re.ASCII)
#: Another object's member or a chain of them: code, unless a digit or sign makes it look like a key.
_MEMBER = re.compile(r"[A-Za-z_]\w*+(?:(?:\.|->|::)[A-Za-z_]\w*+)++", re.ASCII)


def base_spans(text: str, lowered: str) -> list[tuple[int, int, int]]:
    """Matches of the fixed patterns as (start, kind, end)."""
    found = []
    if any(n in lowered for n in _ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def score(name: str, value: str) -> int:
    """How likely ``value`` is a secret if ``name`` holds it; from ``LEAST_SCORE`` on it is taken for one."""
    name = name.lower()
    weight = max((w for part, w in SENSITIVE.items() if part in name), default=0)
    if not weight or len(value) < 6 or PLACEHOLDER.match(value):
        return 0
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in Counter(value).values())
    classes = sum(any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return weight + (bits >= 2.5) + (classes >= 2) + (classes >= 3) - (" " in value) - 2 * value.isalpha()


def _is_type(found: str) -> bool:
    """Whether ``found`` is a type: names joined by ``|``, each with or without arguments in brackets."""
    depth, outer = 0, []
    for c in found:
        if c in "[<(":
            depth += 1
        elif c in "])>":
            depth -= 1
            if depth < 0:
                return False
        elif not depth:
            outer.append(c)
    return not depth and all(_TYPE_NAME.fullmatch(x.strip(" \t")) for x in "".join(outer).split("|"))


def _pairs(text: str) -> Iterator[tuple[str, str, int, int, bool]]:
    """Names with the values that they are assigned: (name, value, start, end, whether the value is a bare word)."""
    at = 0
    while target := _TARGET.search(text, at):
        at = target.end()
        if target["element"]:
            value = _CONTENT.match(text, at)
        else:
            value = _LITERAL.match(text, at)
            declared = _TYPE.match(text, at) if target["sign"] == ":" else None
            if declared and _is_type(declared[1]) and (typed := _LITERAL.match(text, declared.end())):
                # Before a bare word, a word with a digit may as well be the value itself.
                if value and value["bare"] and typed["bare"] and any(map(str.isdigit, value["bare"])):
                    yield target["name"], value["bare"], *value.span("bare"), True
                value = typed
        if value:
            kind = next(k for k, v in value.groupdict().items() if v is not None and k != "more")
            at = value.end()
            if kind != "bare" or not value["more"] and not _MEMBER.fullmatch(value["bare"]):
                yield target["name"], value[kind], *value.span(kind), kind == "bare"


def literal_spans(text: str) -> list[tuple[int, int, int]]:
    """Literals that reach a sensitive name, directly or through constants, as (start, kind, end)."""
    pairs = list(_pairs(text))
    constants = {name: (start, end) for name, _, start, end, bare in reversed(pairs) if not bare}
    found = set()
    last: dict[str, tuple[int, int]] = {}
    for name, value, start, end, bare in pairs:
        if bare:
            # The latest definition above counts, or else the first one below.
            start, end = last.get(value) or constants.get(value) or (start, end)
        last[name] = (start, end)
        if score(name, text[start:end]) >= LEAST_SCORE:
            found.add((start, 3, end))
    return sorted(found)


def find_secrets(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind; a literal that lies whole inside a pattern's match is not told twice."""
    if not text:
        return []
    lowered = text.lower()
    spans = base_spans(text, lowered)
    if any(part in lowered for part in SENSITIVE):
        starts = sorted(s for s, _, _ in spans)
        # The furthest end of the matches that start no later than each start.
        ends = [0, *accumulate((e for _, _, e in sorted(spans)), max)]
        spans += [x for x in literal_spans(text) if ends[bisect_right(starts, x[0])] < x[2]]
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``spans``) of every document: kind, start and end (exclusive) in code points.

    NULL and empty texts have none. Every input row gives one row, and no rows give none; other columns are not read.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = pa.array([find_secrets(t) for t in b.column(1).to_pylist()], spans_type)
            yield pa.RecordBatch.from_arrays([b.column(0), spans], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)
