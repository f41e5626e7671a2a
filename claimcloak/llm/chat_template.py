"""Render and parse conversations with a chat template, validating the output by round trip."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """The role and text of a single message."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point span of its content in the formatted text."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """A template that renders turns as `<start_token>role\\ntext<end_token>\\n`.

    A special token within a role or text is escaped with a backslash after its first character;
    if it already has backslashes there, one more is added. Newlines in a role are also escaped.

    Args:
        start_token: Special token that starts a turn.
        end_token: Special token that ends a turn.
        reserved_tokens: Additional special tokens that must not appear unescaped in content.
    """

    def __init__(
        self,
        start_token: str = "<|im_start|>",
        end_token: str = "<|im_end|>",
        reserved_tokens: Sequence[str] = ("<|endoftext|>",),
    ):
        tokens = [start_token, end_token, *reserved_tokens]
        if any(len(token) < 2 or set(token) & set("\\\n%") for token in tokens):
            raise ValueError(
                "A control string needs two characters, and no \\, % or line feed."
            )
        self.opening = start_token
        self.closing = end_token
        splits = [(re.escape(token[0]), re.escape(token[1:])) for token in tokens]
        self._control = re.compile("|".join(map(re.escape, tokens)))
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{rest})" for head, rest in splits)
        )
        self._escape = re.compile(
            "|".join(rf"{head}\\(?=\\*{rest})" for head, rest in splits)
        )

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Render the turns, escaping as needed until the text parses back into the same turns."""
        rendered = [self._render(turn) for turn in turns]
        while True:
            text = "".join(rendered)
            parsed = list(self.parse(text))
            if [item.turn for item in parsed] == list(turns):
                return text, parsed
            # One conflict can hide later ones, so reparse each turn separately to find them all.
            escaped = [
                (
                    chunk
                    if [item.turn for item in self.parse(chunk)] == [turn]
                    else self._escaped(turn)
                )
                for turn, chunk in zip(turns, rendered, strict=True)
            ]
            if escaped == rendered:
                raise ValueError(
                    "The control strings of this template overlap ambiguously."
                )
            rendered = escaped

    def parse(self, text: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right, stopping at the first malformed one."""
        pos = 0
        while text.startswith(self.opening, pos):
            pos += len(self.opening)
            token_match = self._control.search(text, pos)
            if token_match is None or not text.startswith(
                f"{self.closing}\n", token_match.start()
            ):
                return
            end = token_match.start()
            role, newline, content = text[pos:end].partition("\n")
            if not newline:
                return
            role = self.unescape(role).replace("%0A", "\n").replace("%25", "%")
            yield ParsedTurn(
                Turn(role, self.unescape(content)), end - len(content), end
            )
            pos = end + len(self.closing) + 1

    def unescape(self, content: str) -> str:
        """Restore a turn's original content by unescaping its special tokens."""
        return self._escape.sub(lambda match: match[0][0], content)

    def _escaped(self, turn: Turn) -> str:
        role = turn.role.replace("%", "%25").replace("\n", "%0A")
        role, text = (
            self._to_escape.sub(r"\g<0>\\", content) for content in (role, turn.text)
        )
        return self._render(Turn(role, text))

    def _render(self, turn: Turn) -> str:
        return f"{self.opening}{turn.role}\n{turn.text}{self.closing}\n"
