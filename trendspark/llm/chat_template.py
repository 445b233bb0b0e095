"""Column expressions for rendering conversation turns as text and parsing them back."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. Each is either a control string with optional surrounding whitespace, or whitespace only.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    control string. This prevents content from injecting turns or special tokens, and is fully reversible.

    Attributes:
        start: Delimiter that begins a conversation.
        around: Opening and closing delimiters for specific roles.
        naming: For all other roles, the delimiters before the role name, between it and the text, and after the text.
    """

    start: str
    around: Mapping[str, tuple[str, str]]
    naming: tuple[str, str, str]

    def __post_init__(self):
        closings = [delim.strip() for delim in (*self._closings, self.naming[1])]
        openings = {
            delim.strip()
            for delim in (
                self.start,
                self.naming[0],
                *(pair[0] for pair in self.around.values()),
            )
        }
        if not all(closings) or len({*closings} - openings) < len(closings):
            raise ValueError(
                "Each kind of turn, and a role's name, must end with a control string of its own"
            )
        for control in self.controls:
            if len(control) < 2 or "\\" in control or len(control.split()) > 1:
                raise ValueError(
                    f"{control!r} must have two or more characters, and no backslash or white space"
                )
            if any(_can_overlap(control, other) for other in self.controls):
                raise ValueError(
                    f"{control!r} overlaps a control string, so texts could not be told from marks"
                )

    @property
    def controls(self) -> list[str]:
        delimiters = [
            self.start,
            *self.naming,
            *(delim for pair in self.around.values() for delim in pair),
        ]
        return sorted({delim.strip() for delim in delimiters} - {""})

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{_alternation_pattern(self.controls)}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        header = F.concat(
            F.lit(self.naming[0]), self.escape(role), F.lit(self.naming[1])
        )
        return F.coalesce(
            *[
                F.when(role == name, prefix)
                for name, (prefix, _) in self.around.items()
            ],
            header,
        )

    def closing(self, role: Column) -> Column:
        """Return the suffix that follows a turn's text."""
        closings = [
            F.when(role == name, suffix) for name, (_, suffix) in self.around.items()
        ]
        return F.coalesce(*closings, F.lit(self.naming[2]))

    def write_turn(self, role: Column, text: Column) -> Column:
        return F.concat(self.opening(role), self.escape(text), self.closing(role))

    def read_turns(self, rendered: Column) -> Column:
        """Parse rendered turns into structs of ``role`` and ``text``. The input must not begin with ``start``."""
        turns = F.regexp_extract_all(
            rendered, F.lit(rf"(?s)\G.*?(?:{_alternation_pattern(self._closings)})"), 0
        )
        return F.transform(turns, self._read_turn)

    def _read_turn(self, rendered: Column) -> Column:
        def strip_delimiters(prefix: str, suffix: str) -> Column:
            return F.substr(
                rendered,
                F.lit(len(prefix) + 1),
                F.length(rendered) - len(prefix) - len(suffix),
            )

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        fields = F.split(
            strip_delimiters(self.naming[0], self.naming[2]),
            _alternation_pattern([self.naming[1]]),
            2,
        )
        role_cases = [
            F.when(
                rendered.endswith(suffix),
                build_turn(F.lit(name), strip_delimiters(prefix, suffix)),
            )
            for name, (prefix, suffix) in self.around.items()
        ]
        return F.coalesce(
            *role_cases, build_turn(self.unescape(F.get(fields, 0)), F.get(fields, 1))
        )

    @property
    def _closings(self) -> list[str]:
        return [*(suffix for _, suffix in self.around.values()), self.naming[2]]


def _alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in literals)


def _can_overlap(control: str, other: str) -> bool:
    """Return whether ``other`` can start inside ``control``, excluding an identical match at the same position."""
    suffixes = [control[start:] for start in range(control == other, len(control))]
    return any(
        suffix.startswith(other) or other.startswith(suffix) for suffix in suffixes
    )


# Wraps instructions in [INST] tags and ends each reply with the end-of-sequence token.
INSTRUCT_TEMPLATE = ChatTemplate(
    start="<s>",
    around={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    naming=("[ROLE]", "[/ROLE] ", " [/TURN]"),
)

# Prefixes every turn with a role header.
HEADER_TEMPLATE = ChatTemplate(
    start="<|begin_of_text|>",
    around={},
    naming=("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
)
