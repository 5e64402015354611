"""Read from a style sheet which elements a normal screen shows.

Rules inside ``@media`` count only if their condition holds for a desktop
browser's window with default settings.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator

#: Sizes in pixels of the assumed screen, and its other features.
NUMBERS = {"width": 1280, "height": 800, "device-width": 1280, "device-height": 800, "aspect-ratio": 1.6, "device-aspect-ratio": 1.6,
           "resolution": 1, "color": 8, "monochrome": 0, "grid": 0, "color-index": 0, "-webkit-device-pixel-ratio": 1}
KEYWORDS = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "scripting": "enabled",
            "update": "fast", "display-mode": "browser", "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
            "prefers-contrast": "no-preference", "forced-colors": "none", "color-gamut": "srgb", "overflow-block": "scroll"}
UNITS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4, "dppx": 1, "x": 1, "dpi": 1 / 96}
COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}
#: Blocks whose rules count as if they stood outside.
GROUPS = ("@supports", "@layer", "@container", "@scope")
COMMENT_OR_STRING = re.compile(r"""/\*.*?(?:\*/|\Z)|"(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'""", re.S)


def _number(value: str) -> float | None:
    if value in NUMBERS:
        return NUMBERS[value]
    found = re.fullmatch(r"([+-]?\d*\.?\d+)\s*(?:/\s*(\d*\.?\d+)|([a-z]*))", value)
    if not found or (found[3] or "") not in UNITS or found[2] and not float(found[2]):
        return None
    return float(found[1]) / float(found[2] or 1) * UNITS[found[3] or ""]


def _feature(text: str) -> bool:
    """Whether the screen has one feature, such as ``min-width: 40em`` or ``400px <= width``; unknown ones it hasn't."""
    name, colon, value = (x.strip() for x in text.partition(":"))
    if colon:
        if name in KEYWORDS:
            return KEYWORDS[name] == value
        bound = re.match(r"(-webkit-)?(min|max)-", name)
        name = (bound[1] or "") + name[bound.end():] if bound else name
        wanted = _number(value)
        return name in NUMBERS and wanted is not None and COMPARE[{"min": ">=", "max": "<="}[bound[2]] if bound else "="](NUMBERS[name], wanted)
    parts = [x.strip() for x in re.split(r"([<>]=?|=)", text)]
    if len(parts) > 1:
        numbers = [_number(x) for x in parts[::2]]
        return None not in numbers and all(COMPARE[c](a, b) for a, c, b in zip(numbers, parts[1::2], numbers[1:], strict=False))
    return bool(NUMBERS.get(name)) or KEYWORDS.get(name, "none") not in ("none", "no-preference")


def _condition(text: str) -> bool:
    """A condition without parentheses: media types and the results ``1`` and ``0``, joined by ``and`` or ``or``."""
    text = text.strip()
    if text.startswith("not "):
        return not _condition(text[4:])
    parts = re.split(r"\s+(?:and|or)\s+", text.removeprefix("only "))
    return (any if re.search(r"\sor\s", text) else all)(p.strip() in ("1", "all", "screen") or p.strip().startswith("not ") and not _condition(p.strip()[4:]) for p in parts)


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds for a normal screen; an empty list does."""

    def inner(found: re.Match) -> str:
        text = found[1].strip()
        joined = re.fullmatch(r"(?:not\s+)?[01](?:\s+(?:and|or)\s+(?:not\s+)?[01])*", text)
        return " 1 " if (_condition(text) if joined else _feature(text)) else " 0 "

    def holds(query: str) -> bool:
        changed = 1
        while changed:
            query, changed = re.subn(r"\(([^()]*)\)", inner, query)
        return _condition(re.sub(r"\s+", " ", query))

    return not media.strip() or any(map(holds, media.lower().split(",")))


def screen_rules(css: str) -> Iterator[tuple[list[str], str]]:
    """Selectors and declarations of every rule that holds on a normal screen, in order."""
    #: For each open block: whether its rules count, and its selectors if it is a rule itself.
    blocks: list[tuple[bool, str | None]] = [(True, None)]
    for text, mark in re.findall(r"([^{};]*)([{};]|\Z)", COMMENT_OR_STRING.sub(" ", css)):
        text = text.strip()
        counts, selectors = blocks[-1]
        if mark == "{":
            name = re.match(r"@[\w-]+", text.lower())
            if name is None:
                blocks.append((counts, text))
            else:
                inside = on_screen(text[name.end():]) if name[0] == "@media" else name[0] in GROUPS
                blocks.append((counts and inside, selectors))
            continue
        if text and counts and selectors is not None:
            yield [s.strip() for s in selectors.split(",")], text
        if mark == "}" and len(blocks) > 1:
            blocks.pop()
