"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the packing, so the plan
is made from a histogram with at most one entry per token count, whatever the
size of the corpus:

* pieces above a third of the capacity go at most two to a sequence.  From the
  longest down, each takes the longest partner that still fits;
* shorter pieces, longest first, go to the tightest gap that holds them, and
  open a new sequence only when no gap does.

The plan says, for the r-th piece of each length, which sequence and offset it
gets.  Spark numbers the pieces and looks their places up.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING, NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentiongraph.llm.common import running_total, stored, table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = b"\0\0\0\0"  # token id 0
SEPARATOR = "\x01"
WORD_END = "</w>"  # how the vocabulary marks the last token of a word
#: A comma or stop between a letter and a space always has a token of its own.
LAST_MARK = r"(\pL)([.,])( |$)"
CHUNK_CHARS = 1 << 20
CACHED_WORDS = 200_000  # about 50 MB in each Python worker, which keeps them between tasks
SENT_BYTES = 1 << 23  # pieces go back to Spark whenever their tokens take this much

PIECE_FIELDS = [
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType())]
TOKENS_FIELD = T.StructField("tokens", T.BinaryType())


class _WordTokens(dict):
    """Token ids, as little-endian 32-bit bytes, of the words seen so far."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # Folded words of letters need no further normalising, and spaces are all that parts them.
        settings = json.loads(tokenizer_json)
        settings["normalizer"] = None
        settings["pre_tokenizer"]["pretokenizers"][0] = {
            "type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        self.letters = Tokenizer.from_str(json.dumps(settings))
        self.gap = self._ids(SEPARATOR)[0]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        # A sigma folds by its place in a word, and special tokens are found before folding.
        special = [token["content"] for token in settings["added_tokens"]]
        self.whole = re.compile("|".join(map(re.escape, ["\u03a3", SEPARATOR, *special])))

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        code = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(code.ids, dtype="<u4")

    def _keep(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        for word, start, end in zip(words, (4 * starts).tolist(), (4 * ends).tolist()):
            self[word] = data[start:end]

    def _learn(self, new: list[str]) -> None:
        """Encode new words together.

        Words of letters end at the tokens that say so; others need a separator.
        """
        letters = [w for w in new if w.isalpha()]
        joined = " ".join(letters)
        if is_normalized("NFC", joined):
            ids = self._ids(joined, self.letters)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(letters):
                self._keep(letters, ids, np.append(0, ends), ends)
                new = [w for w in new if not w.isalpha()]
        ids = self._ids(f" {SEPARATOR} ".join(new))
        gaps = np.flatnonzero(ids == self.gap)
        self._keep(new, ids, np.append(0, gaps + 1), np.append(gaps, len(ids)))

    def of(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; this tokenizer folds case and never joins words.

        Arrow finds the distinct words, so that only these are looked up here.
        """
        whole = [k for k, text in enumerate(texts) if self.whole.search(text)]
        folded = [text.lower().replace("\n", " ") for text in texts]
        for k in whole:
            folded[k] = ""
        parted = pc.replace_substring_regex(pa.array(folded, pa.large_string()), LAST_MARK, r"\1 \2\3")
        split = pc.split_pattern(parted, " ")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self) > CACHED_WORDS:
            self.clear()
        self._learn([w for w in distinct if w not in self])
        codes = list(map(self.__getitem__, distinct))
        _, ends, ids = pa.array(codes, pa.large_binary()).take(words.indices).buffers()
        cuts = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()].tolist()
        found = [ids[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]
        for k in whole:
            found[k] = self._ids(texts[k], self.exact).tobytes()
        return found

    def of_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text, read some at a time so that new words are learnt together."""
        some, held = [], 0
        for text in texts:
            some.append(text or "")
            held += len(some[-1])
            if held >= CHUNK_CHARS:
                yield from self.of(some)
                some, held = [], 0
        yield from self.of(some)


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> _WordTokens:
    """One cache for all tasks that a Python worker runs."""
    return _WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                 with_tokens: bool = True) -> DataFrame:
    """Tokenise ``text`` and cut what is longer than ``capacity`` into pieces.

    Every document ends with token id 0; a null or empty text is just that token.
    ``tokenizer_file`` defaults to the word-level file in the folder that
    TOKENIZER_DIR names.  ``tokens`` holds the ids as little-endian unsigned
    32-bit integers.  Other columns of ``docs`` are ignored.  ``piece_id`` tells
    all pieces apart, also those of repeated rows and of documents without an id.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [f.name for f in PIECE_FIELDS] + ["tokens"] * with_tokens

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_tokens(shared.value)
        for batch in batches:
            out, held = [], 0
            for doc_id, ids in zip(batch["doc_id"], words.of_each(batch["text"])):
                ids += END_OF_DOCUMENT
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))
                               + ((part,) if with_tokens else ()))
                held += len(ids)
                if held >= SENT_BYTES:
                    yield pd.DataFrame(out, columns=names)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=names)

    schema = T.StructType(PIECE_FIELDS + [TOKENS_FIELD] * with_tokens)
    return (docs.select("doc_id", "text").mapInPandas(cut, schema)
            .withColumn("piece_id", F.monotonically_increasing_id()))


class Place(NamedTuple):
    """Where pieces ``first_rank``... of one length go: ``per_sequence`` side by side."""

    length: int
    first_rank: int
    per_sequence: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Place]:
    """Places for ``counts[length]`` pieces of each length, in few sequences."""
    left = {n: c for n, c in counts.items() if c}
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, count)
    open_gaps: list[int] = []
    plan: list[Place] = []
    sequences = 0

    def place(length: int, n: int, per_sequence: int, sequence: int, offset: int) -> None:
        plan.append(Place(length, used[length], per_sequence, sequence, offset))
        used[length] += n
        left[length] -= n

    def leave_gap(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            partner = large[at] if at >= 0 else 0
            if partner == length and left[length] == 1:
                at -= 1
                while at >= 0 and not left[large[at]]:
                    at -= 1
                partner = large[at] if at >= 0 else 0
            if partner == length:
                n = left[length] // 2
                place(length, 2 * n, 2, sequences, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                place(length, n, 1, sequences, 0)
                if partner:
                    place(partner, n, 1, sequences, length)
            leave_gap(capacity - length - partner, sequences, n)
            sequences += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                leave_gap(capacity, sequences, -(-left[length] // (capacity // length)))
                sequences += -(-left[length] // (capacity // length))
                continue
            gap = open_gaps[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            place(length, filled * each, each, first, capacity - gap)
            leave_gap(gap - each * length, first, filled)
            leave_gap(gap, first + filled, n - filled)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``, in place of ``piece_id``.

    The pieces of a sequence lie side by side from offset 0.  ``length`` must be
    from 1 to ``capacity``, and ``piece_id`` unique and the same whenever
    ``pieces`` is read, as in a written table.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(sorted(plan_packing(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)
    numbered = running_total(pieces.select("piece_id", "length"), ["length"], ["piece_id"], F.lit(1), "rank")

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, each, sequence, offset = shared.value.T
        keys = (length << 44) + first
        for b in batches:
            rank = b["rank"].to_numpy()
            at = np.searchsorted(keys, (b["length"].to_numpy() << 44) + rank, side="right") - 1
            turn = rank - first[at]
            yield pd.DataFrame({
                "piece_id": b["piece_id"],
                "sequence_id": sequence[at] + turn // each[at],
                "offset": offset[at] + turn % each[at] * length[at]})

    places = numbered.mapInPandas(look_up, "piece_id long, sequence_id long, offset long")
    return pieces.join(places, "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = token_pieces(table(spark, tables_dir, "documents"), with_tokens=False)
    return pack(stored(pieces, "pieces"))
