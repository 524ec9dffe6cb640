"""CSV dialects and the column expressions that parse their records."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidloom.functions.text import BLANKS, trim

NULL_VALUES = ("", "NA")

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_ASCII = bytes(range(128))
_UPPER_HALF = bytes(range(128, 256))


@dataclass(frozen=True)
class Dialect:
    """The separator, quoting rules and encoding of a CSV file. Defaults to RFC 4180 in UTF-8.

    With ``bare_quotes``, a quote opens a quoted field only at the start of the field and is a literal elsewhere,
    as in ``5" pipe``. Without ``multiline``, every line is one record regardless of quoting. ``encoding`` must be
    UTF-8 or a single-byte superset of ASCII, such as ``cp1252``.
    """

    separator: str = ","
    encoding: str = "utf-8"
    multiline: bool = True
    bare_quotes: bool = False

    def __post_init__(self):
        if (
            len(self.separator) != 1
            or not self.separator.isascii()
            or self.separator in '"\r\n'
        ):
            raise ValueError(
                "the separator must be one ASCII character other than a quote or a line end"
            )
        if not self._is_utf8 and (
            self._characters(_ASCII) != _ASCII.decode()
            or not self._characters(_UPPER_HALF)
        ):
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor an extension of ASCII by single bytes"
            )

    def decoded(self, raw: Column) -> Column:
        """Decode bytes that Spark read as UTF-8 using this dialect's encoding. Invalid bytes become U+FFFD."""
        if self._is_utf8:
            return F.make_valid_utf8(raw)
        latin1_text = F.decode(raw.cast("binary"), "ISO-8859-1")
        return F.translate(
            latin1_text, _UPPER_HALF.decode("latin-1"), self._characters(_UPPER_HALF)
        )

    def is_decodable(self, raw: Column) -> Column:
        """Return whether ``raw`` can be decoded losslessly."""
        return (
            F.is_valid_utf8(raw)
            if self._is_utf8
            else ~self.decoded(raw).contains(_REPLACEMENT_CHAR)
        )

    def ends_quoted(self, line: Column, starts_quoted: bool) -> Column:
        """Return whether a line ends inside a quoted field, given whether it starts inside one."""
        if not self.multiline:
            return F.lit(False)
        if self.bare_quotes:
            open_quote = self._opening
            separator = self._separator
            complete_field = f'(?:{open_quote}{_QUOTED_CONTENT_PATTERN}"|(?!{open_quote}))[^{separator}]*+{separator}'
            normalized_line = F.concat(F.lit('"'), line) if starts_quoted else line
            in_quotes = normalized_line.rlike(
                rf"\A(?:{complete_field})*+{open_quote}{_QUOTED_CONTENT_PATTERN}\z"
            )
        else:
            n_quotes = F.octet_length(line) - F.octet_length(
                F.replace(line, F.lit('"'))
            )
            in_quotes = n_quotes % 2 != int(starts_quoted)
        return F.when(line.contains('"'), in_quotes).otherwise(starts_quoted)

    def split(self, record: Column) -> Column:
        """Split a record into raw fields, stopping at the first quoting error."""
        open_quote = self._opening
        separator = self._separator
        unquoted_pattern = (
            f"(?!{open_quote})[^{separator}]*+"
            if self.bare_quotes
            else f'[^"{separator}]*+'
        )
        # \G anchors each match to the end of the previous one, so matching stops at a quoting error.
        field_pattern = rf'\G({open_quote}{_QUOTED_CONTENT_PATTERN}"{self._padding}|{unquoted_pattern}){separator}'
        matched_fields = F.regexp_extract_all(
            F.concat(record, F.lit(self.separator)), F.lit(field_pattern), 1
        )
        # Java's split has a fast path that skips the regex engine for a single literal or escaped character.
        split_pattern = (
            self.separator if self.separator.isalnum() else f"\\{self.separator}"
        )
        return F.when(record.contains('"'), matched_fields).otherwise(
            F.split(record, split_pattern)
        )

    def covers(self, fields: str, record: Column) -> Column:
        """Return whether the fields from ``split`` cover the entire record, meaning its quoting is valid."""
        return F.concat_ws(self.separator, fields) == record

    def value(self, field: Column, missing: Sequence[str] = NULL_VALUES) -> Column:
        """Unquote and trim a field, returning null if the result is in ``missing``."""
        trimmed = trim(field)
        unescaped = trim(
            F.replace(
                trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit('""'), F.lit('"')
            )
        )
        # Without escaped quotes, the only quotes are the enclosing ones, which can be trimmed with the whitespace.
        value = F.when(field.contains('""'), unescaped).otherwise(
            F.btrim(field, F.lit(BLANKS + '"'))
        )
        if self.bare_quotes:
            value = F.when(trimmed.startswith('"'), value).otherwise(trimmed)
        return reduce(F.nullif, map(F.lit, missing), value)

    def values(
        self, fields: Column | str, missing: Sequence[str] = NULL_VALUES
    ) -> Column:
        """Apply ``value`` to each field in an array."""
        return F.transform(fields, lambda field: self.value(field, missing))

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name in ("utf-8", "utf-8-sig")

    @property
    def _separator(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def _padding(self) -> str:
        return "[{}]*+".format(" \t\r".replace(self.separator, ""))

    @property
    def _opening(self) -> str:
        return f'{self._padding}"'

    def _characters(self, byte_values: bytes) -> str | None:
        """Decode each byte independently. Return None if any byte starts a multi-byte sequence."""
        decoder = codecs.getincrementaldecoder(self.encoding)
        characters = [decoder("replace").decode(bytes([byte])) for byte in byte_values]
        return "".join(characters) if all(characters) else None


DEFAULT_DIALECT = Dialect()
