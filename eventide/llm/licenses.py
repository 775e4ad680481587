"""Licence notices and licence texts in documents.

``license_notices.tsv`` has the wordings by which texts state their licence, and
``license_texts`` the licences themselves.  A document's five-word shingles (shorter ones for
shorter wordings) are read in overlapping windows.  MinHash samples of a window that
equal those of a template retrieve the template; the shingles of the window then tell exactly how
much of the template it holds.  A window is at most four times as long as its template, so
with ``BANDS`` bands of one sample a window that holds three quarters of a template is missed
about once in 100,000 times.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.texts import ALPHANUMERIC, blocks, constants, shingles, span_hashes, word_spans

BANDS = 72
# Ends the names of whole licence texts; without it they are SPDX identifiers.
TEXT = "-text"


def known_licenses() -> dict[str, list[str]]:
    """The wordings of every notice and licence text by name."""
    found = defaultdict(list)
    folder = files("eventide.llm")
    for line in (folder / "license_notices.tsv").read_text("utf-8").splitlines():
        name, wording = line.split("\t")
        found[name].append(wording)
    for file in (folder / "license_texts").iterdir():
        found[file.name.removesuffix(".txt") + TEXT].append(file.read_text("utf-8"))
    return dict(found)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, cuts = word_spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), cuts


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _samples(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of MinHash samples for each run of hashes."""
    scale = (constants(BANDS, 8) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shift = (constants(BANDS, 9) >> np.uint64(32)).astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(high * a + b, begins) for a, b in zip(scale, shift)], axis=1)


class Templates:
    """Templates by shingle length and window size, with their shingles and samples."""

    def __init__(self, texts: dict[str, str | list[str]], words: int):
        self.sizes: dict[int, dict[int, list[tuple[str, np.ndarray]]]] = {}
        for name, wordings in sorted(texts.items()):
            for text in [wordings] if isinstance(wordings, str) else wordings:
                for _, _, data, offsets in blocks(pa.array([text])):
                    hashes, cuts = _words(data, offsets)
                    length = min(words, len(hashes))
                    if length:
                        own = np.unique(shingles(hashes, cuts, length)[0])
                        step = 1 << (len(own) - 1).bit_length()
                        self.sizes.setdefault(length, {}).setdefault(step, []).append((name, own))
        self.shingles = {length: np.unique(np.concatenate([own for group in sizes.values() for _, own in group]))
                         for length, sizes in self.sizes.items()}
        self.samples = {(length, step): np.concatenate([_samples(own, np.zeros(1, np.int64)) for _, own in group])
                        for length, sizes in self.sizes.items() for step, group in sizes.items()}

    def find(self, data: np.ndarray, offsets: np.ndarray, least: float) -> Iterator[tuple[int, str, float]]:
        """(text, template, share of its shingles) for the fullest window of each pair."""
        words, word_cuts = _words(data, offsets)
        best: dict[tuple[int, str], float] = {}
        for length, sizes in self.sizes.items():
            hashes, cuts = shingles(words, word_cuts, length)
            # texts without any shingle of a template are done
            hits = np.flatnonzero(_among(hashes, self.shingles[length]))
            texts = np.unique(np.searchsorted(cuts, hits, side="right") - 1)
            if not len(texts):
                continue
            hashes = np.concatenate([hashes[cuts[i]:cuts[i + 1]] for i in texts])
            cuts = np.concatenate([[0], np.cumsum(np.diff(cuts)[texts])])
            found: dict[int, dict[tuple[int, int], tuple[str, float, np.ndarray]]] = defaultdict(dict)
            for step, group in sizes.items():
                for row, i, held in self._windows(hashes, cuts, length, step):
                    name, own = group[i]
                    share = len(held) / len(own)
                    if share >= least and share > found[row].get((step, i), ("", 0))[1]:
                        found[row][step, i] = name, share, held
            for row, matches in found.items():
                for name, share in _explained(list(matches.values())):
                    key = (int(texts[row]), name)
                    best[key] = max(share, best.get(key, 0))
        yield from ((row, name, share) for (row, name), share in sorted(best.items()))

    def _windows(self, hashes: np.ndarray, cuts: np.ndarray, length: int, step: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, template, shingles of the template in the window) for windows that resemble a template."""
        group = self.sizes[length][step]
        if step == 1:
            # a single shingle is its own sample
            single = np.concatenate([own for _, own in group])
            order = np.argsort(single, kind="stable")
            hits = np.flatnonzero(_among(hashes, single[order]))
            for row, value in set(zip((np.searchsorted(cuts, hits, side="right") - 1).tolist(), hashes[hits].tolist())):
                for i in np.flatnonzero(single == np.uint64(value)):
                    yield row, int(i), group[i][1]
            return
        counts = -(-np.diff(cuts) // step)
        rows = np.repeat(np.arange(len(counts)), counts)
        begins = cuts[rows] + step * (np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts))
        samples = _samples(hashes, begins)
        joined = np.flatnonzero(rows[1:] == rows[:-1])
        samples[joined] = np.minimum(samples[joined], samples[joined + 1])
        ends = np.minimum(begins + 2 * step, cuts[rows + 1])
        wanted = self.samples[length, step]
        alike = np.zeros(len(rows), bool)
        for band in range(BANDS):
            alike |= _among(samples[:, band], np.sort(wanted[:, band]))
        for w in np.flatnonzero(alike):
            window = np.unique(hashes[begins[w]:ends[w]])
            for i in np.flatnonzero((wanted == samples[w]).any(axis=1)):
                own = group[i][1]
                yield int(rows[w]), int(i), own[_among(own, window)]


def _explained(matches: list[tuple[str, float, np.ndarray]]) -> Iterator[tuple[str, float]]:
    """The matches of one text without those that are only part of another licence's match.

    Licences share most of their words with other versions of themselves: a notice of version 2 also
    holds four fifths of that of version 3.
    """
    for name, share, held in matches:
        if not any(len(other) > len(held) and name.removesuffix(TEXT) != rival.removesuffix(TEXT) and _among(held, other).all()
                   for rival, _, other in matches):
            yield name, share


def license_notices(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, words: int = 5,
                    least: float = 0.75) -> DataFrame:
    """(doc_id, license, containment) for every template of which a document holds at least ``least``.

    ``templates`` maps names to a wording or several, by default ``known_licenses()``; of several the
    fullest counts.  Words are compared without case and punctuation.  Null and empty texts hold none; repeated rows give repeated results.
    """
    known = Templates(known_licenses() if templates is None else templates, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for first, _, data, offsets in blocks(batch["text"]):
                found = [(ids[first + row].as_py(), name, share) for row, name, share in known.find(data, offsets, least)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.float64()))],
                    names=["doc_id", "license", "containment"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, containment double")
