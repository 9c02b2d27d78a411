"""Secrets in texts, also where they hide under layers of encoding.

A document starts as one layer on a worklist. Each layer is scanned, then every encoding found
in it (percent escapes, Unicode escapes, base64, and compressed data inside base64) is
undone into a further layer, until no new layer appears. A layer seen before is not read
again, which ends cycles. Each character of a layer knows the part of the document it came
from, so findings in any layer give a span of the document.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from tagrollup.llm.texts import map_texts

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Every hex secret and every base64 blob lies in such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Base64 broken into lines, as mail and key files hold it.
WRAPPED = re.compile(r"(?:[A-Za-z0-9+/_-]{32,}\r?\n[\x20\t]{0,8})+[A-Za-z0-9+/_-]+={0,2}")
#: Where compressed data may begin in base64: at its start, or after the path or name it follows.
PACKED = re.compile(r"(?:^|(?<=[/_-]))(?=H4sI|e[AFJN])")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|\\U[0-9A-Fa-f]{8})+")
#: Inflated data is read to its end in layers of about this many bytes, so that a few bytes cannot fill a task's memory.
LAYER_BYTES = 1 << 22
#: Characters that no secret and no encoding contains, after which inflated data is cut.
BREAKS = (b"\n", b"\r", b"\t", b"\0", b",", b";")
#: Data without such a character is cut after this many bytes, and the next layer begins so many before the cut.
MOST_BYTES, OVERLAP = 4 * LAYER_BYTES, 1 << 16

Spans = set[tuple[int, int, int]]


def scan(text: str, raw: bytes, runs: list[re.Match]) -> Spans:
    """``(start, kind, end)`` of the plain secrets of one layer."""
    spans: Spans = set()
    lowered = raw.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans |= {(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS}
    if b"AKIA" in raw:
        spans |= {(m.start(), 1, m.end()) for m in ACCESS.finditer(text)}
    for run in runs:
        spans |= {(m.start(), 2, m.end()) for m in HEX.finditer(text, run.start(), run.end())}
    return spans


def _unpercent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _ununicode(run: str) -> str:
    codes = [int(code, 16) for code in re.split(r"\\[uxU]", run)[1:]]
    units = b"".join(c.to_bytes(2, "little") if c < 0x10000 else chr(min(c, 0x10FFFF)).encode("utf-16-le") for c in codes)
    return units.decode("utf-16-le", "replace")


def _compressed(data: bytes) -> bool:
    """Whether data begins as gzip or zlib files do; a text may begin with an x, too."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and not data[:64].isascii()


def _inflate(parts: Iterable[bytes]) -> Iterator[bytes]:
    """What compressed data holds, up to its end or to where it is damaged."""
    machine = zlib.decompressobj(47)
    try:
        for part in parts:
            while part:
                if machine.eof:  # another file follows in the same data
                    machine = zlib.decompressobj(47)
                if found := machine.decompress(part, 1 << 18):
                    yield found
                part = machine.unused_data if machine.eof else machine.unconsumed_tail
        if found := machine.flush():
            yield found
    except zlib.error:
        return


def _unwrap(data: bytes) -> Iterator[bytes] | None:
    """``data`` in parts with every compression around it undone; None if there is none."""
    first, rest, seen = data, iter(()), set()
    while _compressed(first) and first not in seen:  # data can inflate to itself
        inner = _inflate(chain([first], rest))
        if (start := next(inner, None)) is None:
            break
        seen.add(first)
        first, rest = start, inner
    return chain([first], rest) if seen else None


def _layers(parts: Iterable[bytes]) -> Iterator[bytes]:
    """Parts joined to layers that cut no secret and no encoding in two.

    Only data that goes on for ``MOST_BYTES`` without a place to cut at may lose what is longer than ``OVERLAP``.
    """
    held: list[bytes] = []
    size = 0
    for part in parts:
        size += len(part)
        cut = max(map(part.rfind, BREAKS)) + 1 if size >= LAYER_BYTES else 0
        if cut:
            yield b"".join([*held, part[:cut]])
            held, size = [], len(part) - cut
        held.append(part[cut:])
        if size >= MOST_BYTES:
            yield (whole := b"".join(held))
            held, size = [whole[-OVERLAP:]], OVERLAP
    yield b"".join(held)


def _decoded(body: str) -> bytes:
    """Bytes of base64 characters, less a last one that begins no byte."""
    body = body[:len(body) - (len(body) % 4 == 1)]
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return b""


def _unbase64(run: str) -> Iterator[str]:
    """What a base64 run may hold: compressed data, inflated, and text from each of the four places it may begin at.

    Encoded text can follow other characters of the alphabet, such as a path, so only one reading
    makes sense, and the others hold nothing to find. Bytes that are no UTF-8 are passed over, and the
    zeros of wider encodings left out.
    """
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    for begin in PACKED.finditer(run.rstrip("=")):
        for layer in _layers(_unwrap(_decoded(body[begin.start():])) or ()):
            yield layer.replace(b"\0", b"").decode("utf-8", "replace")
    for skipped in range(4):
        yield _decoded(body[skipped:]).replace(b"\0", b"").decode("utf-8", "replace")


def _replaced(text: str, starts: np.ndarray, ends: np.ndarray, pattern: re.Pattern, decode) -> tuple:
    """``text`` with each match decoded; every decoded character maps to its whole match."""
    parts, first, last, done = [], [], [], 0
    for match in pattern.finditer(text):
        a, b = match.span()
        plain = decode(match[0])
        parts += [text[done:a], plain]
        first += [starts[done:a], np.full(len(plain), starts[a])]
        last += [ends[done:a], np.full(len(plain), ends[b - 1])]
        done = b
    return "".join([*parts, text[done:]]), np.concatenate([*first, starts[done:]]), np.concatenate([*last, ends[done:]])


def _undone(text: str, raw: bytes, runs: list[re.Match], starts: np.ndarray | None, ends: np.ndarray | None) -> Iterator[tuple]:
    """Further layers of one layer, each with the start and end in the document of every character."""
    for run in chain(runs, WRAPPED.finditer(text) if runs and b"\n" in raw else ()):
        a, b = run.span()
        span = (a, b) if starts is None else (int(starts[a]), int(ends[b - 1]))
        for plain in _unbase64("".join(run[0].split())):
            yield plain, np.broadcast_to(span[0], len(plain)), np.broadcast_to(span[1], len(plain))
    for mark, pattern, decode in ((b"%", PERCENT, _unpercent), (b"\\", UNICODE, _ununicode)):
        if mark in raw and pattern.search(text):
            if starts is None:
                starts = np.arange(len(text))
                ends = starts + 1
            yield _replaced(text, starts, ends, pattern, decode)


def find_secrets(raw: bytes | None) -> tuple[Spans, Spans]:
    """Spans found in the text as it stands, and spans found in any layer, those included."""
    raw = raw or b""
    text = raw.decode("utf-8", "replace")
    runs = list(LONG_RUN.finditer(text))
    base = scan(text, raw, runs)
    if b"%" not in raw and b"\\" not in raw and not runs:
        return base, base
    found, seen = set(base), {hashlib.sha256(raw).digest()}
    work = [_undone(text, raw, runs, None, None)]
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        plain, first, last = layer
        data = plain.encode("utf-8", "replace")
        # The same text may hide in several places, so a layer is known by its place too.
        place = (hashlib.sha256(data).digest(), int(first[0]), int(last[-1])) if plain else None
        if place is None or place in seen:
            continue
        seen.add(place)
        inner = list(LONG_RUN.finditer(plain))
        found |= {(int(first[a]), kind, int(last[b - 1])) for a, kind, b in scan(plain, data, inner)}
        work.append(_undone(plain, data, inner, first, last))
    return base, found


def render(spans: Spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_spans, spans)`` of every document.

    The counts and ``base_spans`` cover secrets in plain sight; ``spans`` adds those found under
    encodings, each with the span of the encoded part. Spans are ``kind:start:end`` in code
    points, end exclusive. A null text is empty and has none. Repeated rows give repeated results.
    """

    def each(batches):
        for (ids,), texts in batches:
            found = [find_secrets(text) for text in texts]
            counts = {f"n_{name}": [sum(kind == k for _, kind, _ in base) for base, _ in found]
                      for k, name in enumerate(KINDS)}
            yield {"doc_id": ids, **counts, "base_spans": [render(base) for base, _ in found],
                   "spans": [render(every) for _, every in found]}

    return map_texts(docs, each, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
                                 "base_spans string, spans string", "doc_id")
