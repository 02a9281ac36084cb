"""A plain, character-by-character reading of CSV text, to compare results with."""

from __future__ import annotations


def plain_records(text: str) -> list[tuple[int, str, list[str], bool]]:
    """Each record's first line, whole text, raw fields and whether its quotes close."""
    records, fields, field, start, line, inside, begin = [], [], "", 0, 1, False, 1
    for at, char in enumerate(text + "\n"):
        last = at == len(text)
        if char == '"':
            inside = not inside
        if char == "\n" and (not inside or last):
            whole = text[start:at]
            records.append((begin, whole, [*fields, field] if whole else [], not inside))
            fields, field, start, begin = [], "", at + 1, line + 1
        elif char == "," and not inside:
            fields.append(field)
            field = ""
        else:
            field += char
        line += char == "\n"
    return records


def plain_value(field: str) -> str | None:
    """A field's text without enclosing quotes; empty text is None."""
    if len(field) > 1 and field[0] == field[-1] == '"' and '"' not in field[1:-1].replace('""', ""):
        field = field[1:-1].replace('""', '"')
    return field or None
