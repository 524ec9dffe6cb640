"""Cell text extraction from a single HTML table. Pages are rarely valid XML, so Spark's xpath cannot be used."""

from __future__ import annotations

import re
from html.parser import HTMLParser

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
_CELL_TAGS = {"td", "th"}
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_BLOCK_TAGS = (
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul"
).split()

# HTML allows some end tags to be omitted. Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {"tr"},
    **dict.fromkeys(_SECTION_TAGS, _SECTION_TAGS),
    **dict.fromkeys(_BLOCK_TAGS, {"p"}),
}


def extract_table_cells(
    html: str | None, container_id: str, div_no: int
) -> list[list[str]] | None:
    """Return rows of cell text from the first table in the container's ``div_no``-th div, or None if not found."""
    if html is None:
        return None
    parser = _TableParser(container_id, div_no)
    # HTMLParser raises on unknown "<![...]>" sections and on extremely long numeric character references.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    if parser.rows is None:
        return None
    return [
        ["".join(fragments).strip(" \t\r\n") for fragments in row]
        for row in parser.rows
    ]


class _TableParser(HTMLParser):
    """Track the stack of open elements, assigning roles along the path container > div > table > row > cell."""

    def __init__(self, container_id: str, div_no: int):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[list[str]]] | None = None
        self._container_id = container_id
        self._container_seen = False
        self._divs_to_go = div_no
        self._open: list[tuple[str, str | None]] = [("", None)]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._end(_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._role(tag, attrs, self._open[-1][1])))

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] == "cell":
            self.rows[-1][-1].append(data)

    def _role(self, tag: str, attrs: list, parent: str | None) -> str | None:
        if not self._container_seen and ("id", self._container_id) in attrs:
            self._container_seen = True
            return "container"
        if parent == "container" and tag == "div":
            self._divs_to_go -= 1
            return "div" if self._divs_to_go == 0 else None
        if parent == "div" and tag == "table" and self.rows is None:
            self.rows = []
            return "table"
        if parent == "table" and tag == "tr":
            self.rows.append([])
            return "row"
        if parent == "row" and tag in _CELL_TAGS:
            self.rows[-1].append([])
            return "cell"
        inherits_role = parent == "cell" or (
            parent in ("table", "row") and tag != "table"
        )
        return parent if inherits_role else None

    def _end(self, tags: set[str]) -> None:
        """Close the innermost open element in ``tags``, without searching past the enclosing table."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                del self._open[depth:]
                return
            if self._open[depth][0] == "table":
                return
