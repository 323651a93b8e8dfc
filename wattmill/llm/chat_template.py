"""A chat template that escapes control strings to prevent special-token injection."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Markers and ``reserved`` strings in a role or text are escaped by inserting a backslash after
    their first character. Already escaped occurrences get another backslash, which makes escaping
    reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    text_start: str = "<text>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        if len(set(self.markers)) < 3 or any(
            len(control) < 2 or "\\" in control or first_chars.intersection(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "markers must differ, and a control string needs two characters, no backslash, "
                "and a first character that none has further in"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters of a turn, in order."""
        return self.turn_start, self.text_start, self.turn_end

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.reserved

    def reserving(self, strings: Iterable[str]) -> "ChatTemplate":
        """Return a copy that also escapes ``strings``, such as a tokenizer's special tokens."""
        return replace(self, reserved=(*self.reserved, *strings))

    def escape(self, text: str) -> str:
        """Escape every control string in ``text``."""
        return self._openers.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return (
            self._broken_openers.sub(lambda match: match[0][0], text)
            if "\\" in text
            else text
        )

    def format_turn(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        prefix = self.turn_start + self.escape(role) + self.text_start
        return prefix, self.escape(text), self.turn_end

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        matches = re.findall(turn_pattern, formatted, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]

    @cached_property
    def _openers(self) -> re.Pattern:
        return self._openers_with("")

    @cached_property
    def _broken_openers(self) -> re.Pattern:
        return self._openers_with("\\")

    def _openers_with(self, suffix: str) -> re.Pattern:
        """Compile a regex matching a control string's first character followed by ``suffix``.

        The control string may already be escaped.
        """
        patterns = (
            rf"{re.escape(control[0] + suffix)}(?=\\*{re.escape(control[1:])})"
            for control in self._controls
        )
        return re.compile("|".join(patterns))
