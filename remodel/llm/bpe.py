"""Byte-pair merging for whole slices of text at once.

A :class:`BytePairs` reads a public tokenizer file and merges many different
words in parallel, giving for each the ids that the file's merge list defines.
Splitting follows one of the two rules those files use: words that carry their
leading blank (``keep_blanks``), or lower-cased words without white space.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from remodel.llm import textbuf
from remodel.llm.textbuf import Slice

LETTER, NUMBER, BLANK, OTHER = 1, 2, 3, 0
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
LONG_WORD = 200
CLASS_BLOCK = 1 << 15
_DONE = 1 << 30  # above every rank


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of every code point, asked once from the tokenizers library itself.

    It is asked in blocks, since all workers of an executor do this at the same
    moment and one text of all characters takes hundreds of megabytes each time.
    """
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    table = np.full(0x110000, OTHER, np.uint8)
    splits = [(kind, pre_tokenizers.Split(Regex(pattern), "removed", invert=True))
              for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+"))]
    for at in range(0, len(points), CLASS_BLOCK):
        block = points[at:at + CLASS_BLOCK]
        text = block.astype("<u4").tobytes().decode("utf-32-le")
        for kind, split in splits:
            for _, (a, b) in split.pre_tokenize_str(text):
                table[block[a:b]] = kind
    return table


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def _classes(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Class of each byte's character, and which bytes begin a character."""
    table, data = char_classes(), s.data
    kind = table[:256][data]
    first = (data & 0xC0) != 0x80
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        point = (data[lead] & (0xFF >> (size + 1))).astype(np.int64)
        for k in (1, 2, 3):
            on = size > k
            point[on] = point[on] << 6 | data[lead[on] + k] & 0x3F
        found = table[point]
        for k in range(4):
            on = size > k
            kind[lead[on] + k] = found[on]
    return kind, first


def split_words(s: Slice, keep_blanks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a slice, in order."""
    data, n = s.data, len(s.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind, first = _classes(s)
    doc = np.zeros(n + 1, bool)
    doc[s.bounds] = True
    start = np.empty(n, bool)
    start[0] = True
    start[1:] = kind[1:] != kind[:-1]
    start |= doc[:-1]
    if not keep_blanks:
        start |= (kind == NUMBER) & first

    # Contractions: an apostrophe that opens a word takes its letters along.
    quote = np.flatnonzero((data == 39) & start)
    if keep_blanks:
        quote = quote[(quote == 0) | doc[quote] | (data[quote - 1] != 32)]
    if len(quote):
        stop = s.bounds[np.searchsorted(s.bounds, quote, "right")]
        free = np.ones(len(quote), bool)
        for text in CONTRACTIONS:
            fits = free & (quote + len(text) <= stop)
            for k, byte in enumerate(text[1:], 1):
                fits[fits] = data[quote[fits] + k] == byte
            at = quote[fits]
            start[at + 1] = False
            after = at + len(text)
            start[after[after < n]] = True
            free &= ~fits

    if keep_blanks:
        # The last blank before a word stands alone, or opens the word if it is a space.
        run = np.flatnonzero(start & (kind != BLANK) & ~doc[:-1])
        run = run[kind[run - 1] == BLANK]
        last = run - 1
        while not first[last].all():
            last = last - ~first[last]
        start[last] = True
        start[run[data[last] == 32]] = False
        starts = np.flatnonzero(start)
        return starts, np.append(starts[1:], n)
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], n)
    solid = kind[starts] != BLANK
    return starts[solid], ends[solid]


class BytePairs:
    """Merge list and vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.keep_blanks = not end
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int64)
        self.last = np.array([vocab[c + end] for c in alphabet], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 20 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.merged = keys[order], order.astype(np.int64), merged
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        byte_of = {c: b for b, c in enumerate(alphabet)}
        size = max([*vocab.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            body = token.removesuffix(end) if end else token
            pieces[i] = bytes(byte_of[c] for c in body) + (b" " if body != token else b"")
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _DONE)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One very long word: a heap of pairs over a linked list of symbols."""
        ids = ids.copy()
        n = len(ids)
        before, after = np.arange(-1, n - 1), np.arange(1, n + 1)
        alive = np.ones(n, bool)
        ranks = self._ranks(ids[:-1], ids[1:])
        heap = [(int(r), i, int(ids[i]), int(ids[i + 1]))
                for i, r in enumerate(ranks) if r < _DONE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j >= n or ids[i] != a or ids[j] != b:
                continue
            ids[i], alive[j], after[i] = self.merged[rank], False, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    r = int(self._ranks(ids[x:x + 1], ids[y:y + 1])[0])
                    if r < _DONE:
                        heapq.heappush(heap, (r, int(x), int(ids[x]), int(ids[y])))
        return ids[alive]

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Ids of many words: one flat array, and each word's start and length in it.

        Every round merges, in each unfinished word, the first of its pairs
        with the lowest rank, as the merge list prescribes.
        """
        count = len(starts)
        out_start, out_length = np.zeros(count, np.int64), np.zeros(count, np.int64)
        done: list[np.ndarray] = []
        filled = 0

        def keep(words, sizes, symbols):
            nonlocal filled
            out_start[words] = filled + np.cumsum(sizes) - sizes
            out_length[words] = sizes
            done.append(symbols)
            filled += len(symbols)

        for w in np.flatnonzero(lengths > LONG_WORD):
            ids = self.inner[data[starts[w]:starts[w] + lengths[w]]]
            ids[-1] = self.last[data[starts[w] + lengths[w] - 1]]
            ids = self._merge_long(ids)
            keep(np.array([w]), np.array([len(ids)]), ids)
        word = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
        size = lengths[word]
        ids = self.inner[data[textbuf.ranges(starts[word], size)]]
        tail = np.cumsum(size) - 1
        ids[tail] = self.last[data[starts[word] + size - 1]]
        rank = np.full(len(ids), _DONE)
        if len(ids) > 1:
            rank[:-1] = self._ranks(ids[:-1], ids[1:])
            rank[tail] = _DONE
        while len(word):
            begin = np.cumsum(size) - size
            # rank and place in one number: the smallest is the first pair of the lowest rank
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), begin)
            over, best = best >> 32 == _DONE, best & 0xFFFFFFFF
            if over.any():
                mask = np.repeat(over, size)
                keep(word[over], size[over], ids[mask])
                ids, rank = ids[~mask], rank[~mask]
                gone = np.cumsum(np.where(over, size, 0))
                at = (best - gone)[~over]
                word, size = word[~over], size[~over]
                if not len(word):
                    break
            else:
                at = best
            ids[at] = self.merged[rank[at]]
            left = np.ones(len(ids), bool)
            left[at + 1] = False
            ends = (np.cumsum(size) - 1 == at + 1)
            ids, rank = ids[left], rank[left]
            at = at - np.arange(len(at))
            size = size - 1
            begin = np.cumsum(size) - size
            rank[at] = _DONE
            inner = at[~ends]
            rank[inner] = self._ranks(ids[inner], ids[inner + 1])
            inner = at[at > begin]
            rank[inner - 1] = self._ranks(ids[inner - 1], ids[inner])
        flat = np.concatenate(done) if done else np.zeros(0, np.int64)
        return flat, out_start, out_length

    def segments(self, s: Slice) -> tuple[Slice, np.ndarray, np.ndarray]:
        """Normalised text cut at special tokens.

        Returns the pieces as a slice, the document of each piece, and the id
        of each piece that is a special token (-1 for ordinary text).
        """
        raw = s.data.tobytes()
        marked = any(t.encode() in raw for t in self.special)
        if self.keep_blanks and not marked:
            return s, np.arange(len(s)), np.full(len(s), -1)
        pieces, doc, special = [], [], []
        for k in range(len(s)):
            text = raw[s.bounds[k]:s.bounds[k + 1]].decode("utf-8", "replace")
            for part in self._special.split(text) if marked else (text,):
                special.append(self.special.get(part, -1))
                if special[-1] < 0 and not self.keep_blanks:
                    part = lower(unicodedata.normalize("NFC", part))
                pieces.append(part.encode())
                doc.append(k)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        return Slice(s.first, data, bounds), np.array(doc), np.array(special)

    def encode(self, s: Slice, lookup=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice's documents in one array, and where each document begins and ends.

        ``lookup(data, starts, lengths)`` may give known words' ids, in the
        form :meth:`merge` returns them with length 0 for unknown words.
        """
        docs = len(s)
        s, doc, special = self.segments(s)
        starts, ends = split_words(s, self.keep_blanks)
        code, place = textbuf.distinct_spans(s.data, starts, ends)
        first, size = starts[place], (ends - starts)[place]
        if lookup is None:
            flat, at, count = self.merge(s.data, first, size)
        else:
            flat, at, count = lookup(s.data, first, size)
            unseen = np.flatnonzero(count == 0)
            more, where, length = self.merge(s.data, first[unseen], size[unseen])
            at[unseen], count[unseen] = where + len(flat), length
            flat = np.concatenate([flat, more])
        at, count = at[code], count[code]
        if (special >= 0).any():
            # a special token is one word with one id, in place of its text
            held = np.flatnonzero(special >= 0)
            piece = np.searchsorted(s.bounds, starts, "right") - 1
            rest = special[piece] < 0
            where = np.concatenate([starts[rest], s.bounds[held]])
            at = np.concatenate([at[rest], len(flat) + np.arange(len(held))])
            count = np.concatenate([count[rest], np.ones(len(held), np.int64)])
            flat = np.concatenate([flat, special[held]])
            order = np.argsort(where, kind="stable")
            starts, at, count = where[order], at[order], count[order]
        ids = flat[textbuf.ranges(at, count)].astype("<u4")
        total = np.concatenate([[0], np.cumsum(count)])
        edge = s.bounds[np.searchsorted(doc, np.arange(docs + 1))]
        return ids, total[np.searchsorted(starts, edge)]

    def decode(self, ids: np.ndarray) -> bytes:
        """Text bytes of a run of ids."""
        return self.piece_bytes[textbuf.ranges(self.piece_starts[ids], self.piece_lengths[ids])].tobytes()


@lru_cache(maxsize=1)
def _own_lower() -> tuple[re.Pattern, dict[int, str]]:
    """Characters whose lower case differs between Python's tables and the tokenizers library."""
    to_lower = normalizers.Lowercase()
    upper = [chr(c) for c in range(128, 0x20000) if not 0xD800 <= c < 0xE000]
    theirs = to_lower.normalize_str("\n".join(upper)).split("\n")
    table = {ord(c): low for c, low in zip(upper, theirs) if low != c.lower()} | {ord("Σ"): "σ"}
    return re.compile("[" + "".join(map(chr, table)) + "]"), table


def lower(text: str) -> str:
    """Lower case character by character (a final sigma is not treated apart)."""
    if not text.isascii():
        special, table = _own_lower()
        if special.search(text):
            text = text.translate(table)
    return text.lower()


@lru_cache(maxsize=4)
def load(path: str) -> BytePairs:
    return BytePairs(path)
