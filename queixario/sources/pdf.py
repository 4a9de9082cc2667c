"""Extract the text layer of simple PDFs: uncompressed or Flate-compressed pages in a single-byte Latin font.

Scanned, encrypted and composite-font documents require a document parsing service and yield no text here.
"""

import re
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_STREAM = re.compile(rb"stream\r?\n(.*?)(?:endstream|\Z)", re.DOTALL)
_TOKEN = re.compile(
    rb"\((?P<literal>(?:\\.|[^\\()]|\((?:\\.|[^\\()])*+\))*+)\)"
    rb"|(?<!<)<(?P<hexadecimal>(?:[0-9A-Fa-f]{2}|\s)++)>"
    rb"|(?P<operator>\b(?:BT|ET|Td|TD|Tm|Tj|TJ)\b|T\*|['\"])"
    rb"|(?P<number>-?[0-9]++)(?:\.[0-9]*+)?",
    re.DOTALL,
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r?\n|(.))", re.DOTALL)
_NAMED_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_NEWLINE_OPERATORS = {b"BT", b"Td", b"TD", b"Tm", b"T*", b"'", b'"'}
_SHOW_TEXT_OPERATORS = {b"Tj", b"TJ", b"'", b'"'}
# Minimum gap between two strings, in thousandths of the font size, that counts as a space rather than kerning.
_WORD_GAP = 150
# Glyph IDs from composite or re-encoded fonts decode to control characters.
_UNDECODABLE = re.compile("[\\x00-\\x08\\x0e-\\x1f\\ufffd]")
_MAX_UNDECODABLE_RATIO = 0.05


def extract_pdf_text(content: Column | str) -> Column:
    """Extract all lines of text from a binary PDF column, or an empty string if none can be read."""
    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("string")
    def extract_text_udf(contents: pd.Series) -> pd.Series:
        return contents.map(extract_text)

    return extract_text_udf(content)


def extract_text(pdf: bytes) -> str:
    text_bytes = b"".join(
        _extract_page_text(_decompress_stream(stream))
        for stream in _STREAM.findall(pdf)
    )
    text, undecodable_count = _UNDECODABLE.subn(
        "", text_bytes.decode("cp1252", "replace")
    )
    return (
        ""
        if undecodable_count > _MAX_UNDECODABLE_RATIO * len(text_bytes)
        else "\n".join(filter(None, text.splitlines()))
    )


def _decompress_stream(stream: bytes) -> bytes:
    try:
        return zlib.decompressobj().decompress(stream)
    except zlib.error:
        return stream


def _extract_page_text(page: bytes) -> bytes:
    text_parts, operands, in_text = [], [], False
    for literal, hexadecimal, operator, number in _TOKEN.findall(page):
        if number:
            operands += [b" "] if operands and float(number) <= -_WORD_GAP else []
            continue
        if not operator:
            operands.append(
                bytes.fromhex(hexadecimal.decode())
                if hexadecimal
                else _ESCAPE.sub(_decode_escape, literal)
            )
            continue
        in_text = operator == b"BT" or (in_text and operator != b"ET")
        if in_text and operator in _NEWLINE_OPERATORS:
            text_parts.append(b"\n")
        if in_text and operator in _SHOW_TEXT_OPERATORS:
            text_parts += operands
        operands = []
    return b"".join(text_parts)


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    octal, character = escape.groups(b"")
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _NAMED_ESCAPES.get(character, character)
    )
