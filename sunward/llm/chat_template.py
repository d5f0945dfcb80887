r"""The chat template, which formats each turn as `<|im_start|>role\ntext<|im_end|>\n`.

Every special token starts with `<|`. Roles and text are escaped by inserting a backslash wherever `<` and `|` are
adjacent or separated only by backslashes. This prevents content from injecting special tokens and is reversible.
"""

from __future__ import annotations

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_role_line(role: str) -> str:
    """Format the role line that follows a turn's start marker, escaping any newlines in the role."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into the original (role, text) of each turn."""
    return [
        (
            re.sub(
                r"\\([\\n])", lambda match: match[1].replace("n", "\n"), unescape(role)
            ),
            unescape(text),
        )
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
