"""An error-tolerant lexer for assignments in source code and configuration files.

It parses ``name = value`` with the operators of common languages, YAML and JSON members, XML
elements, key and value attributes, command-line options and constant definitions. Lexing restarts
at each assignment, so surrounding prose or invalid syntax does not affect it.
"""

import re
from dataclasses import dataclass, field

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""
      \b(?:key|name)=["']({_NAME})["'][ \t]++value=
    | \b(?:define|setenv|putenv|setProperty)\([ \t]*+["']({_NAME})["'][ \t]*+,[ \t]*+
    | (?:\#define[ \t]++|\bENV[ \t]++|(?<!\S)--)({_NAME})(?:=|[ \t]++(?![-=]))
    | <({_NAME})>(?=[^<>\s]++</)
    | (?<![\w.-])({_NAME})["']?\]?[ \t]*+
      (?::[ \t]*+[\w&\[\]]++[ \t]++=|:=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
      [rbfu@]{0,2}(?P<quote>"{3}|'{3}|["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.{1,2}[ \t]++|[ \t]++(?=["'])"""
)
_INTERPOLATION = re.compile(r"\$?\{(\w++)\}|\$(\w++)|%(\w++)%")

# Cap lengths during constant folding, since repeated self-concatenation grows exponentially.
_MAX_VALUE_LENGTH = 1 << 20


@dataclass
class Assignment:
    """A target ``name`` with the ``literals`` and the earlier assignments that make up its value.

    ``length`` and ``characters`` describe the value after constant folding.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    quoted: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in order, resolving each variable reference to its latest assignment."""
    lexer, position = _Lexer(text), 0
    while target := _TARGET.search(text, position):
        position = lexer.read(target[target.lastindex], target.end())
    return lexer.assignments


class _Lexer:
    def __init__(self, text: str):
        self.text = text
        self.assignments: list[Assignment] = []
        self._latest: dict[str, int] = {}

    def read(self, name: str, position: int) -> int:
        """Parse the value assigned to ``name`` at ``position`` and return the resume offset."""
        assignment = Assignment(name)
        resume_position = position
        while (term := _TERM.match(self.text, position)) is not None:
            if term["call"]:
                resume_position = term.end()
                break
            # Strings, such as connection strings, may contain nested assignments.
            resume_position = term.start("quoted") if term["quote"] else term.end()
            if term["bare"] in self._latest:
                self._add_constant(assignment, term["bare"])
            else:
                assignment.quoted |= bool(term["quote"])
                self._add_template(
                    assignment, *term.span("quoted" if term["quote"] else "bare")
                )
            if not (operator := _CONCATENATION.match(self.text, term.end())):
                break
            position = operator.end()
        self._latest[name] = len(self.assignments)
        self.assignments.append(assignment)
        return resume_position

    def _add_template(self, assignment: Assignment, start: int, end: int) -> None:
        for variable in _INTERPOLATION.finditer(self.text, start, end):
            if (name := variable[variable.lastindex]) in self._latest:
                self._add_literal(assignment, start, variable.start())
                self._add_constant(assignment, name)
                start = variable.end()
        self._add_literal(assignment, start, end)

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        if start < end:
            assignment.literals.append((start, end))
            assignment.length += end - start
            assignment.characters.update(self.text[start:end])

    def _add_constant(self, assignment: Assignment, name: str) -> None:
        source = self.assignments[self._latest[name]]
        assignment.sources.append(self._latest[name])
        assignment.length = min(assignment.length + source.length, _MAX_VALUE_LENGTH)
        assignment.characters |= source.characters
        assignment.quoted |= source.quoted
