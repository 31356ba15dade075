"""Finding benchmark passages in documents by multi-pattern search over words.

Patterns are windows of consecutive benchmark words.  The search looks at the
pair of words that would end a window: a shift table says how far the next
possible end is, so most words are never looked at.  Where a pattern may end,
the windows that end in this pair are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows, utf8, with_text, word_hashes

WINDOW = 10

#: Benchmark text searched for in one pass over the documents.  A larger benchmark takes more
#: passes, so the tables sent to the executors never outgrow this.
BYTES_PER_PASS = 16_000_000

#: Letters A-Z become a-z; other ASCII characters except digits and a-z separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
             for c in range(256))

#: Odd multiplier that spreads hashes over their upper bits.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

FOUND = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def folded_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, from the words' hashes."""
    size = max(len(hashes) - length + 1, 0)
    found = np.zeros(size, np.uint64)
    for at in range(length):
        found = (found ^ (found >> np.uint64(29))) * FACTOR + hashes[at:at + size]
    return (found ^ (found >> np.uint64(32))) * FACTOR


class Patterns:
    """Search tables for windows of one length.

    All texts lie end to end in one array of word numbers, and a window is its
    start there, so the tables take a few dozen bytes a window.  Hashes only
    choose the slot to look in; windows are compared word by word.
    """

    def __init__(self, length: int, texts: list[tuple[str, list[bytes]]]):
        self.length, self.block = length, min(2, length)
        self.items = [item for item, _ in texts]
        sizes = np.array([len(words) for _, words in texts])
        ends = np.cumsum(sizes)
        numbers: dict[bytes, int] = {}
        self.text = np.fromiter((numbers.setdefault(word, len(numbers)) for _, words in texts for word in words),
                                np.int32, ends[-1])
        self.vocabulary = list(numbers)
        hashes = word_hashes(self.vocabulary)[self.text]
        owners = np.repeat(np.arange(len(texts), dtype=np.int32), sizes - length + 1)
        starts = np.arange(len(owners)) + (length - 1) * owners.astype(np.int64)
        keys = rolling_hashes(hashes, length)[starts]

        # A window that an item repeats is kept once.
        order = np.lexsort((owners, keys))
        starts, owners, keys = starts[order], owners[order], keys[order]
        again = (owners[1:] == owners[:-1]) & (keys[1:] == keys[:-1])
        for at in range(length):
            again &= self.text[starts[1:] + at] == self.text[starts[:-1] + at]
        new = np.concatenate(([True], ~again))
        self.starts, self.owners, keys = starts[new].astype(np.int32), owners[new], keys[new]

        self.drop = np.uint64(63 - len(keys).bit_length())
        slots = 2 ** (1 + len(keys).bit_length())
        self.slots = np.searchsorted(keys >> self.drop, np.arange(slots + 1, dtype=np.uint64)).astype(np.int32)
        self.shifts = np.full(slots, length - self.block + 1, np.uint8)
        blocks = rolling_hashes(hashes, self.block) >> self.drop
        # Later ends have smaller shifts, which replace the larger ones.
        for end in range(self.block, length + 1):
            self.shifts[blocks[self.starts + (end - self.block)]] = length - end

    def search(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence, in the order of the text."""
        length, end = self.length, self.length
        shifts = self.shifts[rolling_hashes(hashes, self.block) >> self.drop].tolist()
        slots = (rolling_hashes(hashes, length) >> self.drop).tolist()
        while end <= len(words):
            shift = shifts[end - self.block]
            if not shift:
                items = self.items_with(words[end - length:end], slots[end - length])
                if items:
                    yield end - length, items
                shift = 1
            end += shift

    def items_with(self, window: list[bytes], slot: int) -> set:
        found = set()
        for at in range(self.slots[slot], self.slots[slot + 1]):
            start = self.starts[at]
            if [self.vocabulary[word] for word in self.text[start:start + self.length].tolist()] == window:
                found.add(self.items[self.owners[at]])
        return found


def build_patterns(items: Iterable[tuple], window: int = WINDOW) -> list[Patterns]:
    """Tables for the windows of (item, text) rows; a shorter item is one window of its own."""
    texts: dict[int, list[tuple]] = defaultdict(list)
    for item, text in items:
        words = folded_words(text)
        if words:
            texts[min(window, len(words))].append((str(item), words))
    return [Patterns(length, found) for length, found in texts.items()]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def benchmark_parts(benchmark: DataFrame, bytes_per_pass: int) -> Iterator[list[tuple]]:
    """The benchmark's items in parts of bounded size, read one after the other."""
    part, size = [], 0
    for item, text in benchmark.select("item_id", utf8()).where("text IS NOT NULL").toLocalIterator():
        part.append((item, bytes(text)))
        size += len(text)
        if size >= bytes_per_pass:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str],
                  bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """The columns ``keep``, ``n_words``, hit ``spans`` and the ``items`` found, for each document.

    Spans count words from 0; ``last`` is the first word after a span.  Items
    are sorted as strings.  Null and empty texts have no words and no hits,
    and items without words are never found.  An empty benchmark gives no hits.
    """
    spark = documents.sparkSession
    columns = with_text(keep)
    at_text = columns.index("text")
    schema, carried = ("".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in documents.select(*names).schema)
                       for names in (keep, columns))

    def search(rows: DataFrame, part: list[tuple], last: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_patterns(part))

        def scan(stream: Iterable[tuple]) -> Iterator[tuple]:
            for *values, spans, items in stream:
                words = folded_words(values[at_text] and values[at_text].encode())
                hits = [(span["first"], span["last"]) for span in spans or ()]
                names = set(items or ())
                hashes = word_hashes(words)
                for table in shared.value:
                    for at, found in table.search(words, hashes):
                        hits.append((at, at + table.length))
                        names |= found
                yield (*values[:len(keep) if last else None], len(words),
                       [{"first": first, "last": end} for first, end in merged(hits)], sorted(names))

        return map_rows(rows, [*columns, "spans", "items"], scan, (schema if last else carried) + FOUND)

    rows = documents.select(*columns, F.lit(None).alias("spans"), F.lit(None).alias("items"))
    parts = benchmark_parts(benchmark, bytes_per_pass)
    part, after = next(parts, []), next(parts, None)
    while after is not None:
        # Written out, so that one pass's tables are in memory at a time.
        rows = search(rows, part, last=False).checkpoint()
        part, after = after, next(parts, None)
    return search(rows, part, last=True)
