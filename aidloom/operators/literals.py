"""Extract the literal substrings that a Java regular expression requires for a match."""

from __future__ import annotations

import re
from collections.abc import Iterator

Branches = list[list[str]]

_MATCH_ANY: Branches = [[]]
# Alternations that would expand the branch count beyond this limit are left to the regex engine.
_MAX_BRANCHES = 16
_CLASS_MEMBER_PATTERN = r"[^\\\[\]] | \\[^c]"
_TOKEN_RE = re.compile(
    r"""(?: (?P<open> \( (?: \? (?: <?[=!] | <\w+> | > | [dimsuU-]*: ) | (?!\?) ) )
          | (?P<close> \) )
          | (?P<bar> \| )
          | (?P<char> [^\\()\[|.^$*+?{] | \\[^0-9A-Za-z] )
          | \\ (?P<code> x[0-9A-Fa-f]{2} | x\{[0-9A-Fa-f]{1,5}\} | u[0-9A-Fa-f]{4} )
          | \[ (?P<members> (?!\^?\]) (?: MEMBER | \[ (?!\^?\]) (?: MEMBER )+ \] )+ ) \]
          | (?P<other> [.^$] | \\[aAbBdDefGhHnrRsStvVwWXzZ] | \\[pP] (?: \{[\w=]+\} | [A-Z] )
                     | \\[0-9]+ | \\k<\w+> | \(\?[dimsuU-]+\) )
        ) (?P<repeat> (?: [*+?] | \{\d+(?:,\d*)?\} ) [?+]? )?""".replace(
        "MEMBER", _CLASS_MEMBER_PATTERN
    ),
    re.VERBOSE | re.DOTALL,
)
# Also match other escapes, so an escaped backslash followed by Q does not start a quoted literal.
_QUOTED_LITERAL_RE = re.compile(r"\\Q(?P<quoted>.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_SURROGATES = range(0xD800, 0xE000)


def required_literals(pattern: str) -> Branches:
    """Return lists of literals such that any text containing a match contains every literal in at least one list.

    For case-insensitive patterns, the literals may appear in a different case. The result is conservative and may
    omit required literals. Unsupported syntax, such as comments or deeply nested character classes, yields only
    the empty string.
    """
    pattern = _QUOTED_LITERAL_RE.sub(
        lambda match: (
            match[0] if match["quoted"] is None else _escape_literal(match["quoted"])
        ),
        pattern,
    )
    tokens = list(_TOKEN_RE.finditer(pattern))
    is_fully_tokenized = sum(len(token[0]) for token in tokens) == len(pattern)
    return [
        branch or [""]
        for branch in (_parse_group(iter(tokens)) if is_fully_tokenized else _MATCH_ANY)
    ]


def _parse_group(tokens: Iterator[re.Match]) -> Branches:
    """Consume tokens up to the next unmatched closing parenthesis and return their required literals."""
    completed, current, literal = [], _MATCH_ANY, ""
    for token in tokens:
        is_optional = re.match(r"[*?]|\{0+\b", token["repeat"] or "")
        if (character := _parse_literal_char(token)) and not is_optional:
            literal += character
            if not token["repeat"]:
                continue
        current = _concat_branches(current, [[literal]] if literal else _MATCH_ANY)
        literal = ""
        if token["close"]:
            return _MATCH_ANY if is_optional else completed + current
        if token["bar"]:
            completed = completed + current
            current = _MATCH_ANY
        elif token["open"]:
            group_branches = _parse_group(tokens)
            current = (
                current
                if token["open"].endswith("!")
                else _concat_branches(current, group_branches)
            )
        elif token["members"] and not is_optional:
            current = _concat_branches(current, _expand_char_class(token["members"]))
    return completed + _concat_branches(current, [[literal]] if literal else _MATCH_ANY)


def _parse_literal_char(token: re.Match) -> str | None:
    """Return the token's literal character, or ``None`` for non-literals and escaped surrogates."""
    if not token["code"]:
        return token["char"] and token["char"][-1]
    code_point = int(token["code"].strip("xu{}"), 16)
    return None if code_point in _SURROGATES else chr(code_point)


def _escape_literal(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z]", r"\\\g<0>", text)


def _concat_branches(first: Branches, second: Branches) -> Branches:
    if [] in second or len(first) * len(second) > max(
        _MAX_BRANCHES, len(first), len(second)
    ):
        return first
    return [left + right for left in first for right in second]


def _expand_char_class(members: str) -> Branches:
    """Expand a small character class of letters, digits or ranges into one branch per character."""
    if not re.fullmatch(r"(?:\w-\w|\w(?!-))+", members):
        return _MATCH_ANY
    ranges = [
        range(ord(member[0]), ord(member[-1]) + 1)
        for member in re.findall(r"\w-\w|\w", members)
    ]
    return (
        [[chr(code_point)] for char_range in ranges for code_point in char_range]
        if sum(map(len, ranges)) <= _MAX_BRANCHES
        else _MATCH_ANY
    )
