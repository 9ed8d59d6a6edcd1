"""Page counts of scanned PDFs, counted on the executors.

A PDF's page count is the ``/Count`` of the page tree its catalog points to.
The helper finds the catalog, the page tree and, when the count is stored apart,
the count itself, plainly or inside compressed object streams.  Updated files hold
several copies of an object; the one written last counts.  Each search passes over the
bytes once, so the time follows the file size.  A file that does not open as a document
(no header, no end marker, no catalog, damaged objects) gets no count.
"""

from __future__ import annotations

import re
import zlib

_ROOT = re.compile(rb"/Root\s+(\d+)\s+(\d+)\s+R")
_PAGES = re.compile(rb"/Pages\s+(\d+)\s+(\d+)\s+R")
_COUNT = re.compile(rb"/Count\s+(\d+)(?:\s+(\d+)\s+(R))?")
_N = re.compile(rb"/N\s+(\d+)")
_FIRST = re.compile(rb"/First\s+(\d+)")
_NUMBER = re.compile(rb"\s*(\d+)")


def _packed_objects(data: bytes) -> dict[int, tuple[int, bytes]]:
    """Objects inside compressed streams: number -> (place of the stream, content), last one wins."""
    found: dict[int, tuple[int, bytes]] = {}
    done = 0
    while (at := data.find(b"/ObjStm", done)) >= 0:
        start, end = data.find(b"stream", at), data.find(b"endstream", at)
        head = data[max(data.rfind(b"obj", done, at), done):max(start, at)]
        done = max(end, at + 1)
        n, first = _N.search(head), _FIRST.search(head)
        if not n or not first or not 0 <= start < end:
            continue
        body = data[start + len(b"stream"):end].removeprefix(b"\r").removeprefix(b"\n")
        try:
            body = zlib.decompressobj().decompress(body) if b"/Filter" in head else body
            table = [int(x) for x in body[:int(first[1])].split()[:2 * int(n[1])]]
        except (zlib.error, ValueError):
            continue
        starts = [int(first[1]) + offset for offset in table[1::2]]
        for number, lo, hi in zip(table[::2], starts, [*starts[1:], len(body)]):
            found[number] = (at, body[lo:hi])
    return found


class _Objects:
    def __init__(self, data: bytes):
        self.data = data
        self.packed = _packed_objects(data)

    def get(self, number: bytes, generation: bytes) -> bytes:
        """The newest content of an object; empty when the file does not hold it."""
        plain = -1
        for m in re.finditer(number + rb"\s+" + generation + rb"\s+obj\b", self.data):
            if not self.data[max(m.start() - 1, 0):m.start()].isdigit():
                plain, start = m.start(), m.end()
        place, content = self.packed.get(int(number), (-1, b""))
        if place > plain:
            return content
        if plain < 0:
            return b""
        end = self.data.find(b"endobj", start)
        return self.data[start:end if end >= 0 else None]


def page_count(data: bytes | None) -> int | None:
    """The page count a PDF declares, or None when it does not open as a document.

    Bytes before the header and after the end marker are ignored.
    """
    begin = data.find(b"%PDF-") if data else -1
    if begin < 0 or data.find(b"%%EOF", begin) < 0:
        return None
    root = None
    for root in _ROOT.finditer(data, begin):
        pass
    if root is None:
        return None
    objects = _Objects(data)
    pages = _PAGES.search(objects.get(*root.groups()))
    count = _COUNT.search(objects.get(*pages.groups())) if pages else None
    if count and count[3]:
        count = _NUMBER.match(objects.get(count[1], count[2]))
    return int(count[1]) if count else None
