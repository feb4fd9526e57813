"""Fingerprint texts with a Merkle tree over runs of words, paragraphs and sections.

Runs end where a word's hash says so, and sections where a paragraph's does, so
an edit changes only the branches that it touches. Roots test equality; below
unequal roots, sections with unequal hashes lead to the edited paragraphs.

A fingerprint is text: the root, then for each section ``|``, its hash, ``:`` and
its paragraphs separated by ``/``, each the codes of its runs one after the other.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starling.llm.words import range_hashes, slices, word_starts

RUN_WORDS = 6
SECTION_PARAGRAPHS = 4
CODE = 6
NODE = 16


def _node(parts: bytes) -> str:
    return hashlib.blake2b(parts, digest_size=NODE // 2).hexdigest()


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null counts as empty."""
    out = []
    for _, data, offsets in slices(texts):
        starts = word_starts(data, offsets)
        words = range_hashes(data, starts)
        newline = np.flatnonzero(data == 10) + 1
        edges = np.unique(np.concatenate([offsets[:-1], newline]))
        edges = edges[edges < len(data)]  # where paragraphs begin
        text_of = np.searchsorted(offsets, starts, side="right")
        ends_run = (words[:-1] % np.uint64(RUN_WORDS) == 0) & (text_of[1:] == text_of[:-1])
        runs = np.union1d(edges, starts[1:][ends_run])
        hashes = range_hashes(data, runs)
        codes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        run_of = np.searchsorted(runs, np.append(edges, len(data)))
        paragraph_of = np.searchsorted(edges, offsets)
        for a, b in zip(paragraph_of, paragraph_of[1:], strict=False):
            root, sections, section = hashlib.blake2b(digest_size=NODE), [], []
            for p in range(a, b):
                exact = codes[run_of[p] : run_of[p + 1]]
                section.append((exact.tobytes(), exact[:, : CODE // 2].tobytes().hex()))
                if p == b - 1 or exact[-1, -1] % SECTION_PARAGRAPHS == 0:
                    node = _node(b"/".join(x for x, _ in section))
                    root.update(node.encode())
                    sections.append(f"|{node}:" + "/".join(x for _, x in section))
                    section = []
            out.append(root.hexdigest() + "".join(sections))
    return out


def _sections(fingerprint: str) -> list[tuple[str, str]]:
    return [tuple(section.split(":")) for section in fingerprint.split("|")[1:]]


def _codes(sections: list[tuple[str, str]]) -> Counter:
    runs = "".join(paragraphs for _, paragraphs in sections).replace("/", "")
    return Counter(runs[i : i + CODE] for i in range(0, len(runs), CODE))


def likeness(a: str, b: str) -> float:
    """The share of runs that two fingerprints have in common, from 0 to 1; 1 only for equal roots."""
    if a[: 2 * NODE] == b[: 2 * NODE]:
        return 1.0
    one, other = _codes(_sections(a)), _codes(_sections(b))
    total = one.total() + other.total()
    return min(2 * (one & other).total() / total, 1 - 1 / (total + 1))


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` lacks; equal sections aren't looked into."""
    known = dict(_sections(b))
    theirs = {p for node, paragraphs in known.items() for p in paragraphs.split("/")}
    edited, first = [], 0
    for node, paragraphs in _sections(a) if a[: 2 * NODE] != b[: 2 * NODE] else ():
        own = paragraphs.split("/")
        edited += [first + i for i, p in enumerate(own) if node not in known and p not in theirs]
        first += len(own)
    return edited


def fingerprint(text: str | Column) -> Column:
    """Fingerprints of a text column; a null or empty text has that of the empty text."""

    @F.arrow_udf("string")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprints(texts), pa.string())

    return of_texts(text)


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two columns of fingerprints."""

    @F.arrow_udf("double")
    def of_pairs(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(likeness, one.to_pylist(), other.to_pylist()), pa.float64())

    return of_pairs(a, b)
