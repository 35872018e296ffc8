"""SentencePiece encoding and decoding of whole batches through a suffix array.

The distinct words of a batch are joined into one text.  Every piece of the
vocabulary is found in it by binary search in the suffix array; the ranges
become edges, which are sorted by position and relaxed from left to right.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from claimwise.llm.text_arrays import slices, span_hashes

BLANK = "▁"
BATCH_CHARS = 400_000
#: A worker remembers the ids of up to so many words, so that later batches index only new ones.
KNOWN_WORDS = 500_000


class PieceModel:
    """The vocabulary of a byte-fallback BPE model with a dummy blank before each text and no normalisation.

    Such a model merges, again and again, the neighbours whose joined piece
    has the best score.  A path through the pieces of a word is the model's
    own one exactly if it would leave each two neighbours on it apart, so the
    relaxation keeps at each position the one piece that fits the last piece
    of the path before it.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.rank = {names[i]: -model.get_score(i) for i in plain}
        self.ids = {names[i]: i for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) != 256 or model.normalize("ﬁ  x") != f"{BLANK}ﬁ{BLANK}{BLANK}x":
            raise ValueError("only models with byte fallback, a dummy prefix and no normalisation are supported")
        blanks = [p for p in self.rank if len(p) > 1 and not p.strip(BLANK)]
        words = [p for p in self.rank if p.strip(BLANK) or len(p) == 1]
        if any(BLANK in p[1:] for p in words) or blanks and min(map(self.rank.get, blanks)) < max(
                map(self.rank.get, words)):
            raise ValueError("pieces that span words, or runs of blanks that merge before words, are not supported")
        #: What each id stands for when decoding.
        self.text = np.array([b""] * size, object)
        for p, i in self.ids.items():
            self.text[i] = p.replace(BLANK, " ").encode()
        for b, i in self.bytes.items():
            self.text[i] = bytes([b])

        letters = sorted({c for p in words for c in p})
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.widest = max(map(len, words))
        self.piece_ids = np.array([self.ids[p] for p in words])
        self.piece_length = np.array([len(p) for p in words])
        self.piece_codes = np.zeros((len(words), self.widest), np.uint16)
        for k, p in enumerate(words):
            self.piece_codes[k, :len(p)] = self.code[[ord(c) for c in p]]
        self.names = names
        self.pairs, self.apart = np.array([-1]), np.array([False])
        self._forget()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging step by step."""
        parts = list(text)
        while True:
            found = [(self.rank[x + y], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.rank]
            if not found:
                return parts
            i = min(found)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the model keeps piece ``right`` apart from ``left`` before it (-1: the start of a word)."""
        pair = right * (len(self.text) + 1) + left + 1
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        if (unknown := self.pairs[at] != pair).any():
            new = np.unique(pair[unknown])
            answer = []
            for p in new.tolist():
                x, y = p % (len(self.text) + 1) - 1, p // (len(self.text) + 1)
                pieces = [self.names[y]] if x < 0 else [self.names[x], self.names[y]]
                answer.append(self.merged("".join(pieces)) == pieces)
            pairs, apart = np.concatenate([self.pairs, new]), np.concatenate([self.apart, answer])
            order = np.argsort(pairs, kind="stable")
            self.pairs, self.apart = pairs[order], apart[order]
            at = np.searchsorted(self.pairs, pair)
        return self.apart[at]

    def edges(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of a piece in ``code`` (0 between words): its position and the piece's number."""
        alphabet = np.unique(code)
        dense = np.zeros(int(self.code.max()) + 1, np.uint64)
        dense[alphabet] = np.arange(len(alphabet))
        bits = max(1, int(len(alphabet)).bit_length())
        fit = 64 // bits
        here = np.flatnonzero(np.isin(self.piece_codes, np.append(alphabet, 0)).all(1))
        padded = np.concatenate([dense[code], np.zeros(self.widest + fit, np.uint64)])
        full = np.uint64((1 << bits) - 1)
        keys, low, high = [], [], []
        for start in range(0, self.widest, fit):
            key, least, most = (np.zeros(n, np.uint64) for n in (len(code), len(here), len(here)))
            for k in range(start, start + fit):
                key = key << np.uint64(bits) | padded[k:k + len(code)]
                own = dense[self.piece_codes[here, k]] if k < self.widest else np.zeros(len(here), np.uint64)
                inside = k < self.piece_length[here]
                least = least << np.uint64(bits) | np.where(inside, own, np.uint64(0))
                most = most << np.uint64(bits) | np.where(inside, own, full)
            keys.append(key), low.append(least), high.append(most)
        suffixes = np.argsort(keys[0]).astype(np.int32)
        same = np.diff(keys[0][suffixes]) == 0
        if len(keys) > 1 and same.any():
            # Only suffixes with equal first keys need the others.
            tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
            own = suffixes[tied]
            suffixes[tied] = own[np.lexsort([k[own] for k in keys[::-1]])]
        keys = [k[suffixes] for k in keys]
        first, stop = (self._search(keys, of, after) for of, after in ((low, False), (high, True)))
        count = stop - first
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        return suffixes[place], np.repeat(here.astype(np.int32), count)

    @staticmethod
    def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """For all pieces at once, how many sorted suffixes come before (or, with ``after``, up to) a key."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]))
        while (busy := low < high).any():
            middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
            before, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for key, want in zip(keys, wanted):
                own = key[middle]
                before |= equal & (own < want)
                equal &= own == want
            before |= equal & after
            low, high = np.where(busy & before, middle + 1, low), np.where(busy & ~before, middle, high)
        return low

    def _paths(self, code: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words of ``code``: each one's word and id, in text order."""
        at, piece = self.edges(code)
        begin = np.zeros(len(code), np.int32)
        begin[start] = start
        begin = np.maximum.accumulate(begin)[at]
        stop = (at + self.piece_length[piece]).astype(np.int32)
        reach = stop - begin
        # Within a step the edges stay in the order of their pieces, which keeps look-ups of pairs close together.
        order = np.argsort(reach.astype(np.uint16 if reach.max(initial=0) < 65536 else np.uint32), kind="stable")
        at, piece, stop, begin, reach = at[order], piece[order], stop[order], begin[order], reach[order]
        last, back = np.full(len(code) + 1, -2), np.zeros(len(code) + 1, np.int64)
        cuts = np.flatnonzero(np.diff(reach, prepend=0, append=reach[-1] + 1 if len(reach) else 1))
        for low, high in zip(cuts[:-1], cuts[1:]):
            a, b, own = at[low:high], stop[low:high], self.piece_ids[piece[low:high]]
            before = np.where(a == begin[low:high], -1, last[a])
            open_ = np.flatnonzero(before > -2)
            good = open_[self.fits(before[open_], own[open_])]
            last[b[good]], back[b[good]] = own[good], a[good]
        owner, ids, places = [], [], []
        live, place = np.arange(len(start)), start + length
        while len(live):
            owner.append(live), ids.append(last[place]), places.append(back[place])
            place = back[place]
            more = place > start[live]
            live, place = live[more], place[more]
        owner, ids, places = map(np.concatenate, (owner, ids, places))
        order = np.argsort(places, kind="stable")
        return owner[order], ids[order]

    def _forget(self) -> None:
        self.known, self.known_ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.known_spans = np.zeros((0, 2), np.int64)

    def _word_ids(self, point: np.ndarray, code: np.ndarray, start: np.ndarray,
                  length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``start``, each with the number of its word, in order."""
        strange = code[start] == 0
        # One text of all words, each followed by a 0.
        room = length + 1
        base = np.cumsum(room) - room
        take = np.minimum(np.arange(room.sum()) - np.repeat(base - start, room), len(code) - 1)
        words = code[take]
        words[base + length] = 0
        plain = np.flatnonzero(~strange)
        owner, ids = self._paths(words, base[plain], length[plain]) if len(plain) else (plain, plain)
        owner = plain[owner]
        # Characters without a piece become the ids of their UTF-8 bytes.
        raw = [(w, self.bytes[b]) for w in np.flatnonzero(strange).tolist()
               for b in chr(point[start[w]]).encode("utf-8", "replace")]
        if raw:
            owner, ids = np.append(owner, [w for w, _ in raw]), np.append(ids, [i for _, i in raw])
            order = np.argsort(owner, kind="stable")
            owner, ids = owner[order], ids[order]
        return owner, ids

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of every text; an empty text has none."""
        joined = "".join(f"{BLANK}{t.replace(' ', BLANK)}" if t else "" for t in texts)
        point = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(point):
            return [np.zeros(0, np.int32) for _ in texts]
        code = self.code[point]
        text_start = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
        # Words begin at blanks, at characters without a piece and at texts; nothing merges across these.
        begin = (point == ord(BLANK)) | (code == 0)
        begin[1:] |= code[:-1] == 0
        begin[text_start[:-1][text_start[:-1] < len(point)]] = True
        start = np.flatnonzero(begin)
        length = np.diff(start, append=len(point))
        key, first, which = np.unique(span_hashes(point, start, start + length), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(key, self.known, assume_unique=True))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = np.arange(len(key))
        if len(new):
            owner, ids = self._word_ids(point, code, start[first[new]], length[first[new]])
            count = np.bincount(owner, minlength=len(new))
            spans = np.stack([len(self.known_ids) + np.cumsum(count) - count, count], 1)
            order = np.argsort(keys := np.concatenate([self.known, key[new]]))
            self.known, self.known_spans = keys[order], np.concatenate([self.known_spans, spans])[order]
            self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])
        offset, count = self.known_spans[np.searchsorted(self.known, key)].T
        many = count[which]
        out = self.known_ids[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - offset[which], many)]
        per_text = np.add.reduceat(np.append(many, 0), np.minimum(np.searchsorted(start, text_start[:-1]), len(many)))
        per_text[np.diff(text_start) == 0] = 0
        return [self._joined_blanks(x) for x in np.split(out, np.cumsum(per_text)[:-1])]

    def _joined_blanks(self, ids: np.ndarray) -> np.ndarray:
        """Runs of single blanks that no word took, merged as the model merges them, after all words."""
        lone = ids == self.ids.get(BLANK, -1)
        if not (lone[1:] & lone[:-1]).any():
            return ids
        cuts = np.flatnonzero(np.diff(lone.astype(np.int8), prepend=0, append=0))
        parts, done = [], 0
        for a, b in zip(cuts[::2].tolist(), cuts[1::2].tolist()):
            if b - a > 1:
                parts += [ids[done:a], self._blanks(b - a)]
                done = b
        return np.concatenate([*parts, ids[done:]]).astype(np.int32)

    def _blanks(self, n: int) -> np.ndarray:
        """The ids of a run of ``n`` blanks."""
        longest = max((len(p) for p in self.rank if not p.strip(BLANK)), default=1)
        head = max(0, n // longest - 2) * longest
        tail = [self.ids[p] for p in self.merged(BLANK * (n - head))]
        return np.array([self.ids[BLANK * longest]] * (head // longest) + tail, np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``, without the dummy blank; broken UTF-8 gives replacement characters."""
        return b"".join(self.text[np.asarray(ids, np.int64)]).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    """The model in file ``path``, read once in each Python worker."""
    return PieceModel(path)


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every document of ``docs`` (doc_id, text) and a check that they give the text back.

    Returns doc_id, token_ids array<int>, n_tokens int and round_trip boolean
    (the decoded ids equal the text).  A null text gives nulls, an empty one
    no ids.  A text that itself holds the blank sign ▁ decodes to a blank
    there, as with any SentencePiece model.  ``model_file`` is a file on the
    driver; it is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(SparkFiles.get(name))
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch["text"]]
            for part in slices([t or "" for t in texts], BATCH_CHARS):
                own = texts[part]
                ids = [None if t is None else x for t, x in zip(own, model.encode([t or "" for t in own]))]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part], "token_ids": ids,
                    "n_tokens": pd.array([None if x is None else len(x) for x in ids], "Int32"),
                    "round_trip": pd.array([None if x is None else model.decode(x) == t for x, t in zip(ids, own)],
                                           "boolean")})

    return docs.select("doc_id", "text").mapInPandas(
        encoded, "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean")
