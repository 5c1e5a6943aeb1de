"""Search patterns given as bare words, globs or regular expressions,
turned into one Java regular expression each so that a single ``rlike``
evaluates them inside the JVM.

* A pattern holding any of ``^ $ | ( ) + { } . \\`` is a regular
  expression, searched anywhere in the value, case-sensitive.
* Otherwise, one holding ``*``, ``?`` or ``[`` is a glob: ``*`` any text,
  ``?`` one character, ``[..]`` a set (``[!..]`` negated).  It must match up
  to the end of the value but may start anywhere, case-sensitive.
* Anything else is a bare word, matched as a substring ignoring case.
"""

from __future__ import annotations

REGEX_CHARS = set("^$|()+{}.\\")
GLOB_CHARS = set("*?[")


def pattern_kind(pattern: str) -> str:
    if any(ch in REGEX_CHARS for ch in pattern):
        return "regex"
    if any(ch in GLOB_CHARS for ch in pattern):
        return "glob"
    return "word"


def _quote(ch: str) -> str:
    return ch if ch.isalnum() or ch == "_" else "\\" + ch


def glob_to_regex(glob: str) -> str:
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = glob.find("]", i + 2)
            if end == -1:
                out.append("\\[")
            else:
                body = glob[i + 1:end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(_quote(ch))
        i += 1
    return "".join(out) + "\\z"


def to_regex(pattern: str) -> str:
    kind = pattern_kind(pattern)
    if kind == "regex":
        return pattern
    if kind == "glob":
        return glob_to_regex(pattern)
    return "(?iu)" + "".join(_quote(ch) for ch in pattern)
