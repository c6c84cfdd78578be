"""Chat templates with round-trip validation.

Text containing a template delimiter could close its own turn and inject another, so all rendered
output is parsed and compared with its input. Turns that fail the round trip are escaped with
increasing strictness until all pass; the other turns are left unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Characters are escaped as HTML-style hexadecimal character references.
_ESCAPE_PATTERN = re.compile("&#x([0-9a-f]{1,5}|10[0-9a-f]{4});")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point span of its text in the rendered output (end exclusive)."""

    turn: Turn
    start: int
    end: int


class MalformedChatError(ValueError):
    """Raised when text does not match the template's grammar."""


class ChatTemplate:
    """A chat grammar in which every turn opens and closes with a delimiter.

        chat = [begin] turn*
        turn = open(role) text close(role)  |  named[0] role named[1] text named[2]

    `roles` maps each standard role to its opening and closing delimiters; others use `named`.
    """

    def __init__(
        self,
        begin: str,
        roles: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str],
    ) -> None:
        openers = [begin, named[0], *(opener for opener, _ in roles.values())]
        delimiters = {*openers, *named, *(closer for _, closer in roles.values())}
        if len(set(openers)) < len(openers) or not all(delimiters):
            raise ValueError(
                "Control strings must not be empty, and opening ones must differ"
            )
        self.begin = begin
        self._roles = dict(roles)
        self._named = named
        self._opened = {opener: role for role, (opener, _) in roles.items()}
        self._control = re.compile(
            "|".join(map(re.escape, sorted(delimiters, reverse=True)))
        )
        # Level 1 escapes the first character of each delimiter or literal escape sequence. Level 2
        # escapes every delimiter character, for text that forms a delimiter with adjacent output.
        self._levels = (
            re.compile(f"(?s)(?={self._control.pattern}|{_ESCAPE_PATTERN.pattern})."),
            re.compile(f"[{re.escape(''.join(sorted(set('&').union(*delimiters))))}]"),
        )

    def format(
        self, turns: Sequence[Turn], begins: bool = True
    ) -> tuple[str, list[ParsedTurn]]:
        """Render `turns` so that they round-trip exactly, returning the text and parsed turns."""
        prefix = self.begin * begins
        escape_levels = [0] * len(turns)
        for _ in range(len(self._levels) + 1):
            rendered_turns = list(map(self._render, turns, escape_levels))
            rendered = prefix + "".join(rendered_turns)
            if (parsed := self._recovered(rendered, turns)) is not None:
                return rendered, parsed
            for index, (rendered_turn, turn) in enumerate(zip(rendered_turns, turns)):
                escape_levels[index] += self._recovered(rendered_turn, [turn]) is None
        raise MalformedChatError(
            "The template's control strings cannot be told from escaped text"
        )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse turns from left to right, without backtracking."""
        turns = []
        position = len(self.begin) if rendered.startswith(self.begin) else 0
        while position < len(rendered):
            opener = self._control.match(rendered, position)
            if opener and opener[0] in self._opened:
                role = self._opened[opener[0]]
                start = opener.end()
                closer = self._roles[role][1]
            elif opener and opener[0] == self._named[0]:
                role, _, start = self._read_up_to(
                    self._named[1], rendered, opener.end()
                )
                closer = self._named[2]
            else:
                raise MalformedChatError(f"No turn opens at {position}")
            text, end, position = self._read_up_to(closer, rendered, start)
            turns.append(ParsedTurn(Turn(role, text), start, end))
        return turns

    def _read_up_to(
        self, expected: str, rendered: str, start: int
    ) -> tuple[str, int, int]:
        delimiter = self._control.search(rendered, start)
        if not delimiter or delimiter[0] != expected:
            raise MalformedChatError(
                f"The text at {start} does not end with {expected!r}"
            )
        return unescape(rendered[start : delimiter.start()]), *delimiter.span()

    def _render(self, turn: Turn, escape_level: int) -> str:
        role, text = turn
        if escape_level:
            role, text = (
                self._levels[escape_level - 1].sub(_escape, field) for field in turn
            )
        if turn.role in self._roles:
            return text.join(self._roles[turn.role])
        return f"{self._named[0]}{role}{self._named[1]}{text}{self._named[2]}"

    def _recovered(
        self, rendered: str, turns: Sequence[Turn]
    ) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(rendered)
        except MalformedChatError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(turns)
            else None
        )


def unescape(text: str) -> str:
    """Decode the escape sequences in `text`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _escape(character: re.Match) -> str:
    return f"&#x{ord(character[0]):x};"


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
HEADER_TEMPLATE = ChatTemplate(
    begin="<|begin|>", roles={}, named=("<|im_start|>", "<|im_sep|>", "<|im_end|>")
)
